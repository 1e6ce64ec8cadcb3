"""Per-player series features as window functions.

A series is one player's rows at one position, ordered by game date with the
upcoming placeholder last; seasons do not split it. Every feature of one row
reads only earlier rows, except the running sum and running mean, which include
the row itself by definition. All features of a table are declared in one
``select`` so the planner shares one exchange and one sort per window spec.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from courtcast.operators.packed import pack

SERIES_PARTITION = ["POSITION", "PLAYER_ID"]
SERIES_ORDER = ["GAME_DATE", "FUTURE_GAME", "GAME_ID"]


def _dates_first(order) -> list[Column]:
    """Rising order with nulls last: a game without a date comes after all others."""
    return [F.col(c).asc_nulls_last() for c in order]


def series_window(partition=SERIES_PARTITION, order=SERIES_ORDER):
    return Window.partitionBy(*partition).orderBy(*_dates_first(order))


def opponent_window(partition=SERIES_PARTITION, order=SERIES_ORDER, opponent="OPPONENT"):
    return Window.partitionBy(*partition, opponent).orderBy(*_dates_first(order))


def gaussian_weights(n: int = 4, std: float = 3.0) -> list[float]:
    """Weight of the row k places back, k = 1..n, centred on the window's middle."""
    centre = (n + 1) / 2.0
    return [math.exp(-0.5 * ((k - centre) / std) ** 2) for k in range(1, n + 1)]


def game_number(w=None) -> Column:
    return F.row_number().over(w or series_window())


def lag_k(x: str, k: int, w=None) -> Column:
    return F.lag(F.col(x), k).over(w or series_window())


def running_sum(x: str, w=None) -> Column:
    """Sum of non-null values so far including this row; null on a null row."""
    w = (w or series_window()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.when(F.col(x).isNotNull(), F.sum(F.col(x)).over(w))


def running_mean_inclusive(x: str, w=None) -> Column:
    """Running sum divided by the game number, so null rows count in the divisor."""
    return running_sum(x, w) / game_number(w)


def mean_prior(x: str, w=None) -> Column:
    """Mean of non-null values over all earlier rows; null if none."""
    w = (w or series_window()).rowsBetween(Window.unboundedPreceding, -1)
    return F.avg(F.col(x)).over(w)


def recent_mean(x: str, n: int = 4, w=None) -> Column:
    """Unweighted mean of non-null values among the n nearest earlier rows."""
    w = (w or series_window()).rowsBetween(-n, -1)
    return F.avg(F.col(x)).over(w)


def recent_mean_gaussian(x: str, n: int = 4, std: float = 3.0, w=None) -> Column:
    """Gaussian-weighted mean of the n nearest earlier rows; weights keep their slot."""
    w = w or series_window()
    return gaussian_from_lags([F.lag(F.col(x), k).over(w) for k in range(1, n + 1)], std)


def prev_vs_opponent(x: str, wo=None) -> Column:
    """Value at the previous meeting with the same opponent."""
    return F.lag(F.col(x), 1).over(wo or opponent_window())


def prev3_vs_opponent(x: str, n: int = 3, wo=None) -> Column:
    """Mean of non-null values over up to n earlier meetings with the same opponent."""
    w = (wo or opponent_window()).rowsBetween(-n, -1)
    return F.avg(F.col(x)).over(w)


def gaussian_from_lags(lags: list[Column], std: float = 3.0) -> Column:
    """Gaussian-weighted mean of already computed lags (lag 1 first); weights keep their slot."""
    num, den = F.lit(0.0), F.lit(0.0)
    for v, g in zip(lags, gaussian_weights(len(lags), std)):
        num = num + F.coalesce(v * g, F.lit(0.0))
        den = den + F.when(v.isNotNull(), F.lit(g)).otherwise(F.lit(0.0))
    return F.when(den > 0, num / den)


def with_features(df: DataFrame, stats: list[str]) -> DataFrame:
    """The model's 140 window features for ``stats`` (7 families each).

    Window functions are evaluated once: lags 1 to 4 feed both the lag features
    and the Gaussian recent mean, which is plain arithmetic in a second projection.
    """
    windowed = df.select(
        "*",
        *[lag_k(s, k).alias(f"{s}_LAG{k}") for k in (1, 2, 3, 4) for s in stats],
        *[mean_prior(s).alias(f"{s}_AVG_PRIOR") for s in stats],
        *[prev_vs_opponent(s).alias(f"{s}_PREV_VS_OPP") for s in stats],
        *[prev3_vs_opponent(s).alias(f"{s}_PREV3_VS_OPP") for s in stats],
    )
    gauss = [gaussian_from_lags([F.col(f"{s}_LAG{k}") for k in (1, 2, 3, 4)]).alias(f"{s}_RECENT_G")
             for s in stats]
    ordered = (list(df.columns)
               + [f"{s}_LAG{k}" for k in (1, 2, 3) for s in stats]
               + [f"{s}_AVG_PRIOR" for s in stats])
    tail = [f"{s}_PREV_VS_OPP" for s in stats] + [f"{s}_PREV3_VS_OPP" for s in stats]
    return windowed.select(*ordered, *gauss, *tail)


def feature_columns(stats: list[str]) -> list[Column]:
    """The 140 window features as single-window expressions (for small ad-hoc use)."""
    cols = []
    for k in (1, 2, 3):
        cols += [lag_k(s, k).alias(f"{s}_LAG{k}") for s in stats]
    cols += [mean_prior(s).alias(f"{s}_AVG_PRIOR") for s in stats]
    cols += [recent_mean_gaussian(s).alias(f"{s}_RECENT_G") for s in stats]
    cols += [prev_vs_opponent(s).alias(f"{s}_PREV_VS_OPP") for s in stats]
    cols += [prev3_vs_opponent(s).alias(f"{s}_PREV3_VS_OPP") for s in stats]
    return cols


def _codes(table: pa.Table, column: str) -> np.ndarray:
    """A number for each distinct value of a column, -1 for null."""
    return table.column(column).combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()


def series_features(x: np.ndarray, known: np.ndarray, first: np.ndarray, opponents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of ``with_features`` for whole series, and which of them are not null.

    ``x`` has a column for each statistic, zero where ``known`` is false; rows are in order, and
    ``first`` says where each series starts.
    """
    n = len(x)
    number, sizes = np.arange(n), np.diff(np.append(first, n))
    start = np.repeat(first, sizes)
    x, known = np.vstack([x, np.zeros_like(x[:1])]), np.vstack([known, np.zeros_like(known[:1])])  # row n: no such game
    back = [np.where(number - k >= start, number - k, n) for k in (1, 2, 3, 4)]
    order = np.lexsort((opponents, start))  # keeps the order of games
    later, earlier = order[1:], order[:-1]
    met = np.full(n + 1, n)
    met[later] = np.where((opponents[later] == opponents[earlier]) & (start[later] == start[earlier]), earlier, n)
    meetings = [met[:n], met[met[:n]], met[met[met[:n]]]]
    total, games = np.zeros((n, x.shape[1])), np.zeros((n, x.shape[1]))
    for at, size in zip(first, sizes):
        np.cumsum(x[at:at + size - 1], axis=0, out=total[at + 1:at + size])
        np.cumsum(known[at:at + size - 1], axis=0, out=games[at + 1:at + size])

    def mean(total: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.divide(total, weight, out=np.zeros_like(total), where=weight > 0), weight > 0

    weights = gaussian_weights()
    families = [*[(x[at], known[at]) for at in back[:3]], mean(total, games),
                mean(sum(x[at] * g for at, g in zip(back, weights)), sum(known[at] * g for at, g in zip(back, weights))),
                (x[meetings[0]], known[meetings[0]]),
                mean(sum(x[at] for at in meetings[::-1]), sum(known[at].astype(float) for at in meetings))]
    values, present = zip(*families)
    return np.hstack(values), np.hstack(present)


def with_packed_features(df: DataFrame, stats: list[str], name: str, opponent: str = "OPPONENT",
                         keep: list[str] | None = None) -> DataFrame:
    """``df`` with the features of ``with_features``, in the same order, as one packed column.

    ``keep`` names the columns of ``df`` to return beside them, by default all.

    The games are numbered by a window over each series, which keeps series whole and in order
    and moves no rows that already lie by player. A task then takes a batch of series at a
    time, all statistics together; a series that goes on in the next batch waits for it.
    """
    number, other, values = "_game_number", "_opponent", "_stats"

    def first_games(rows: pa.Table) -> np.ndarray:
        return np.flatnonzero(rows.column(number).to_numpy() == 1)

    def with_own(rows: pa.Table) -> list[pa.RecordBatch]:
        flat = pc.list_flatten(rows.column(values)).combine_chunks()
        known = flat.is_valid().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        x = flat.fill_null(0.0).to_numpy().reshape(len(rows), -1)
        features = pack(*series_features(x, known, first_games(rows), _codes(rows, other)))
        return rows.drop_columns([number, other, values]).append_column(name, features).combine_chunks().to_batches()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting else rows
            last = int(first_games(rows)[-1])
            if last:
                yield from with_own(rows.slice(0, last))
            waiting = rows.slice(last)
        if waiting:
            yield from with_own(waiting)

    kept = df.select(*(keep or df.columns))
    series = df.select(*kept.columns, game_number().alias(number), F.col(opponent).alias(other),
                       F.array(*[F.col(c).cast("double") for c in stats]).alias(values))
    return series.mapInArrow(add, StructType([*kept.schema]).add(name, BinaryType()))
