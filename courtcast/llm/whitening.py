"""Whitening of embeddings: leading components of their covariance, scaled to unit variance.

Entries are put on a grid of 1/256, so that sums are exact and equal vectors are found as
such. Each distinct vector counts once in the fit, however often it is repeated. Tasks add up
products of centred vectors; only their sum, whose size depends on the dimensions alone, goes
to the driver, which finds the components and sends them to all tasks.

Rows whose vector is null, empty or holds a null or non-finite entry are left out, as are
vectors of another length than most distinct ones have (on a tie the longer length counts).
Repeated rows are each returned. Components without variance are left out, so an empty table
or one with a single distinct vector gives no rows. Other columns of the input are not read.
Entries times 256 times the number of distinct vectors must fit a long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.eigen import EPSILON, leading_components
from courtcast.llm.storage import stored

GRID = 256
COMPONENTS = 4
LARGEST_LONG = float(2 ** 63 - 1)


def on_grid(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Id and ``x``, the vector in whole steps of the grid, of rows with a usable vector."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    entries = F.col(vector_col).cast("array<double>")
    return (vectors.where((F.size(vector_col) > 0) & F.forall(entries, finite))
            .select(F.col(id_col), F.transform(entries, lambda c: F.floor(c * GRID)).alias("x")))


@dataclass(frozen=True)
class Centre:
    """Number of distinct vectors and their exact sums by dimension."""

    n: int
    sums: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean. The whole part of the mean is taken off first, without rounding."""
        whole = self.sums // self.n
        return (x - whole).astype(float) - (self.sums - whole * self.n) / self.n


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def centre_of(distinct: DataFrame) -> Centre:
    sums = (distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at")
            .agg(F.count("value").alias("n"), F.sum("value").alias("total")).orderBy("at").collect())  # one row per dimension
    return Centre(sums[0].n, np.array([row.total for row in sums], np.int64))


def covariance(distinct: DataFrame, centre: Centre) -> np.ndarray:
    """Covariance over the distinct vectors, with their number as divisor."""
    size = len(centre.sums)
    rows, columns = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = centre.deviations(_matrix(batch.column(0), size))
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(columns), pa.array(total[rows, columns])],
                                         ["row", "column", "total"])

    parts = distinct.mapInArrow(products, "row long, column long, total double")
    out = np.zeros((size, size))
    for part in parts.groupBy("row", "column").agg(F.sum("total").alias("total")).collect():
        out[part.row, part.column] = out[part.column, part.row] = part.total / centre.n
    return out


def _project(points: DataFrame, centre: Centre, directions: np.ndarray) -> DataFrame:
    """``points`` with ``scores``, one per component, and ``deviation`` in place of ``x``."""
    others = [c for c in points.columns if c != "x"]
    size, count = directions.shape

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(len(others)), size)
            centred = centre.deviations(x)
            scores = (centred @ directions).ravel()
            # Long arithmetic is exact as long as the result fits, whatever overflows on the way.
            exact = ((centre.n * x - centre.sums) ** 2).sum(axis=1)
            about = ((centre.n * centred) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(exact, mask=about >= LARGEST_LONG),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * count), pa.array(scores))],
                [*others, "deviation", "scores"])

    schema = points.select(*others, F.lit(None).cast("long").alias("deviation"),
                           F.lit(None).cast("array<double>").alias("scores")).schema
    return points.select(*others, "x").mapInArrow(project, schema)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Each usable row's place on the leading components, one row per component.

    Columns: the id; ``component`` from 1 on, by falling variance; ``n`` distinct vectors;
    ``deviation``, the sum over dimensions of (n x - sum)^2 in grid steps (null if it does not
    fit a long); ``whitened``; ``explained``, the component's share of all variance; and
    ``identity_error``, how far the covariance of ``whitened`` is from the identity.
    """
    points = on_grid(vectors, id_col, vector_col)
    distinct = stored(points.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head(1)
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    nothing = points.limit(0).select(id_col, F.from_json(F.lit(None), schema).alias("found")).select(id_col, "found.*")
    if not lengths:
        return nothing
    alike = F.size("x") == lengths[0]["size"]
    distinct, points = distinct.where(alike), points.where(alike)
    centre = centre_of(distinct)
    spread = covariance(distinct, centre)
    total = np.trace(spread)
    values, directions = leading_components(spread, components)
    varied = values > len(spread) * EPSILON * total
    if not varied.any():
        return nothing
    values, scaled = values[varied], directions[:, varied] / np.sqrt(values[varied])

    fitted = _project(distinct, centre, scaled)
    pairs = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    found = fitted.agg(*[F.covar_pop(F.col("scores")[i], F.col("scores")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    error = max(abs(found[f"c{i}_{j}"] - (i == j)) for i, j in pairs)
    shares = F.array(*[F.lit(float(v / total)) for v in values])
    return (_project(points, centre, scaled)
            .select(id_col, "deviation", F.posexplode("scores").alias("at", "whitened"))
            .select(id_col, (F.col("at") + 1).cast("int").alias("component"), F.lit(centre.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(float(error)).alias("identity_error")))
