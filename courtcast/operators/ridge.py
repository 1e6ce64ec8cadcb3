"""Grouped ridge regression with leave-one-out penalty selection.

One independent model per group value (a position) and target. Fitting a whole
group in one task would put a third of the rows in each of three tasks, so the
fit is written as distributed aggregates over a persisted feature table:

1. Per group: feature means over training rows (for imputation) and the sorted
   category levels (for one-hot encoding). Each task sums its own rows.
2. Each task accumulates sufficient statistics per group: count, column sums,
   ZᵀZ, ZᵀY, Σy, Σy², with Z the imputed features shifted by the group means.
   Rows with all targets are summed once for all of them, other rows once for each
   target they have, so a task holds at most one p×p matrix more than there are
   targets. With many tasks the partials are summed in two levels (by group and
   bucket, then by group), so no merge holds more than about √tasks of them.
3. The summed statistics have a size fixed by the feature count, not the data,
   and are solved on the driver like any normal-equation solver: the centred
   Gram matrix is decomposed once per group, S = UΛUᵀ, giving
   β(α) = U(Λ+αI)⁻¹UᵀZᵀy for every penalty at no extra cost.
4. A second scan computes, per row and penalty, the exact leave-one-out residual
   (y − ŷ)/(1 − h) with leverage h = 1/n + Σⱼ (Uᵀ(z − z̄))ⱼ² / (λⱼ + α), and sums
   squares per (group, target, penalty). The least error wins; the smaller α on
   a tie.

Scoring (``score``) multiplies the imputed features of a batch of rows with the
coefficients of all targets at once and adds those of the rows' category levels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.operators.packed import is_packed, unpack

MODEL_SCHEMA = T.StructType([
    T.StructField("POSITION", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("means", T.ArrayType(T.DoubleType())),
    T.StructField("n", T.LongType()),
    T.StructField("loo_mse", T.DoubleType()),
])

LOO_SCHEMA = T.StructType([
    T.StructField("POSITION", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("loo_mse", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("chosen", T.BooleanType()),
])


@dataclass
class RidgeSpec:
    """Columns of a grouped ridge problem. ``group`` names the model key column.

    Rows that have the column ``packed`` hold all numeric features in it. With ``flagged``, the
    second half of ``numeric`` are no columns: they say where the first half is null.
    """

    numeric: list[str]
    categoricals: list[str]
    targets: list[str]
    alphas: list[float]
    group: str = "POSITION"
    level_sep: str = "="
    packed: str | None = None
    flagged: bool = False


@dataclass
class GroupDesign:
    """How one group's rows become a feature vector."""

    numeric_means: np.ndarray            # imputation means (NaN when no values)
    levels: dict[str, list[str]]         # categorical -> sorted levels
    level_freq: dict[str, list[float]] = field(default_factory=dict)

    @property
    def shift(self) -> np.ndarray:
        return np.nan_to_num(self.numeric_means, nan=0.0)

    def width(self, spec: RidgeSpec) -> int:
        return len(spec.numeric) + sum(len(self.levels.get(c, [])) for c in spec.categoricals)

    def names(self, spec: RidgeSpec) -> list[str]:
        out = list(spec.numeric)
        for c in spec.categoricals:
            out += [f"{c}{spec.level_sep}{lv}" for lv in self.levels.get(c, [])]
        return out

    def mean_vector(self, spec: RidgeSpec) -> list[float | None]:
        out = [None if math.isnan(v) else float(v) for v in self.numeric_means]
        for c in spec.categoricals:
            out += list(self.level_freq.get(c, [0.0] * len(self.levels.get(c, []))))
        return out


@dataclass
class GroupSums:
    """Plain sums of one group's rows."""

    rows: int
    sums: np.ndarray
    counts: np.ndarray
    levels: dict[tuple[str, str], int]  # (column, level) -> rows

    def __add__(self, other: GroupSums) -> GroupSums:
        levels = dict(self.levels)
        for key, n in other.levels.items():
            levels[key] = levels.get(key, 0) + n
        return GroupSums(self.rows + other.rows, self.sums + other.sums, self.counts + other.counts, levels)

    def design(self, spec: RidgeSpec) -> GroupDesign:
        means = np.where(self.counts > 0, self.sums / np.maximum(self.counts, 1), np.nan)
        own = {c: sorted((level for column, level in self.levels if column == c), key=lambda x: x.encode())
               for c in spec.categoricals}
        shares = {c: [self.levels[c, level] / self.rows for level in levels] for c, levels in own.items()}
        return GroupDesign(means, own, shares)


def _inputs(rows: DataFrame, spec: RidgeSpec) -> list[Column]:
    """Group, features and category texts, in this order."""
    numeric = spec.numeric[:len(spec.numeric) // 2] if spec.flagged else spec.numeric
    features = [F.col(spec.packed)] if spec.packed in rows.columns else [F.col(c).cast("double") for c in numeric]
    return [F.col(spec.group).cast("string"), *features, *[F.col(c).cast("string") for c in spec.categoricals]]


def _columns(rows: DataFrame, spec: RidgeSpec) -> DataFrame:
    """Group, features, category texts and targets, in this order."""
    return rows.select(*_inputs(rows, spec), *[F.col(c).cast("double") for c in spec.targets])


def _matrix(columns: list[pa.Array], n: int) -> np.ndarray:
    """Columns of numbers side by side, NaN for null."""
    out = np.empty((n, len(columns)))
    for i, column in enumerate(columns):
        out[:, i] = column.to_numpy(zero_copy_only=False)
    return out


def _features(columns: list[pa.Array], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The features of each row, NaN for null, and which of them are null."""
    if is_packed(columns):
        return unpack(columns[0])
    missing = np.zeros((n, len(columns)), bool)
    for i, column in enumerate(columns):
        if column.null_count:
            missing[:, i] = column.is_null().to_numpy(zero_copy_only=False)
    return _matrix(columns, n), missing


def _places(groups: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Each group and where its rows are; rows without a group are left out."""
    coded = groups.dictionary_encode()
    codes = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    for i, group in enumerate(coded.dictionary.to_pylist()):
        yield group, np.flatnonzero(codes == i)


ROWS_AT_ONCE = 4096  # what is computed for a block of rows takes many times its size


def _group_blocks(batches: Iterator[pa.RecordBatch], spec: RidgeSpec) -> Iterator[tuple]:
    """(group, features, category texts, targets) of each group's rows in every block of ``_columns``."""
    for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, len(whole), ROWS_AT_ONCE)):
        last = batch.num_columns - len(spec.targets)
        first = last - len(spec.categoricals)
        x, missing = _features(batch.columns[1:first], len(batch))
        if spec.flagged:
            x = np.hstack([x, missing])
        y = _matrix(batch.columns[last:], len(batch))
        for group, at in _places(batch.column(0)):
            yield group, x[at], [c.take(pa.array(at)) for c in batch.columns[first:last]], y[at]


def design_matrix(x: np.ndarray, texts: list[pa.Array], design: GroupDesign, spec: RidgeSpec) -> np.ndarray:
    """Imputed, shifted numeric block beside the one-hot blocks (unseen level → zeros)."""
    out = np.zeros((len(x), design.width(spec)))
    at = x.shape[1]
    np.subtract(x, design.shift, out=out[:, :at], where=~np.isnan(x))
    for c, values in zip(spec.categoricals, texts):
        levels = design.levels.get(c, [])
        codes = _codes(values, levels)
        seen = np.flatnonzero(codes >= 0)
        out[seen, at + codes[seen]] = 1.0
        at += len(levels)
    return out


def _codes(values: pa.Array, levels: list[str]) -> np.ndarray:
    """The place of each value among ``levels``; -1 for null and unseen ones."""
    return pc.index_in(values, value_set=pa.array(levels, values.type)).fill_null(-1).to_numpy(zero_copy_only=False)


# ---------------------------------------------------------------- step 1: designs

def group_means(train: DataFrame, spec: RidgeSpec) -> DataFrame:
    """(group, feature, mean, n): mean and count of non-null values per numeric column."""
    aggs = []
    for c in spec.numeric:
        aggs += [F.avg(c).alias(f"m__{c}"), F.count(c).alias(f"n__{c}")]
    wide = train.groupBy(spec.group).agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"m__{c}").alias("mean"),
                               F.col(f"n__{c}").alias("n")) for c in spec.numeric])
    return wide.select(spec.group, F.inline(pairs))


def category_levels(train: DataFrame, spec: RidgeSpec) -> DataFrame:
    """(group, column, level, level_index, rows): sorted distinct non-null levels."""
    if not spec.categoricals:
        return train.sparkSession.createDataFrame(
            [], f"{spec.group} string, column string, level string, rows long, level_index int")
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
                      for c in spec.categoricals])
    exploded = train.select(spec.group, F.inline(pairs)).where(F.col("level").isNotNull())
    counted = exploded.groupBy(spec.group, "column", "level").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(spec.group, "column").orderBy(F.col("level").cast("binary"))
    return counted.withColumn("level_index", (F.row_number().over(w) - 1).cast("int"))


SUMS_SCHEMA = "grp string, column string, level string, total double, n long"


def group_sums(rows: DataFrame, spec: RidgeSpec) -> dict[str, GroupSums]:
    """Sums and counts per group, collected: their number and size do not depend on the rows."""
    width = len(spec.numeric)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, GroupSums] = {}
        for batch in batches:
            first = batch.num_columns - len(spec.categoricals)
            x, missing = _features(batch.columns[1:first], len(batch))
            x = np.where(missing, 0.0, x)
            for group, at in _places(batch.column(0)):
                levels = {}
                for c, texts in zip(spec.categoricals, batch.columns[first:]):
                    for pair in texts.take(pa.array(at)).drop_null().value_counts().to_pylist():
                        levels[c, pair["values"]] = pair["counts"]
                own = GroupSums(len(at), x[at].sum(0), (~missing[at]).sum(0), levels)
                found[group] = found[group] + own if group in found else own
        for group, own in found.items():
            out = [(None, None, 0.0, own.rows)]
            out += [(c, None, float(total), int(n)) for c, total, n in zip(spec.numeric, own.sums, own.counts)]
            out += [(c, level, 0.0, n) for (c, level), n in own.levels.items()]
            column, level, total, n = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array([group] * len(out)), pa.array(column, pa.string()), pa.array(level, pa.string()),
                 pa.array(total, pa.float64()), pa.array(n, pa.int64())], ["grp", "column", "level", "total", "n"])

    summed = rows.select(*_inputs(rows, spec)).mapInArrow(add, SUMS_SCHEMA).groupBy("grp", "column", "level").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
    index = {c: i for i, c in enumerate(spec.numeric)}
    found = {r["grp"]: GroupSums(r["n"], np.zeros(width), np.zeros(width, np.int64), {}) for r in summed if r["column"] is None}
    for r in summed:
        own = found[r["grp"]]
        if r["level"] is not None:
            own.levels[r["column"], r["level"]] = r["n"]
        elif r["column"] is not None:
            own.sums[index[r["column"]]], own.counts[index[r["column"]]] = r["total"], r["n"]
    return found


def build_designs(train: DataFrame, spec: RidgeSpec) -> dict[str, GroupDesign]:
    """The per-group imputation means and levels (bounded by feature count)."""
    return {group: own.design(spec) for group, own in group_sums(train, spec).items()}


# ---------------------------------------------------------------- step 2: Gram partials

GRAM_SCHEMA = "grp string, pattern int, bucket int, n long, sums binary"


def _gram_row(group: str, pattern: int, bucket: int, n: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([group]), pa.array([pattern], pa.int32()), pa.array([bucket], pa.int32()), pa.array([n], pa.int64()),
         pa.array([sums.tobytes()], pa.binary())], ["grp", "pattern", "bucket", "n", "sums"])


def _gram_partials(designs: dict, spec: RidgeSpec, buckets: int):
    n_t = len(spec.targets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        bucket = (ctx.partitionId() if ctx else 0) % buckets
        found: dict = {}
        for g, x, texts, y in _group_blocks(batches, spec):
            d = designs.get(g)
            if d is None:
                continue
            z = design_matrix(x, texts, d, spec)
            present = ~np.isnan(y)
            y = np.where(present, y, 0.0)
            full = present.all(axis=1)
            for pattern, rows in [((1 << n_t) - 1, full), *((1 << t, present[:, t] & ~full) for t in range(n_t))]:
                if rows.any():
                    zm, ym = (z, y) if rows.all() else (z[rows], y[rows])
                    own = found.setdefault((g, pattern), [0, 0.0, 0.0, 0.0, 0.0, 0.0])
                    own[0] += len(zm)
                    for i, part in enumerate((zm.sum(0), zm.T @ zm, zm.T @ ym, ym.sum(0), (ym * ym).sum(0)), 1):
                        own[i] = own[i] + part
        for (g, pattern), (n, *sums) in found.items():
            yield _gram_row(g, pattern, bucket, n, np.concatenate([part.ravel() for part in sums]))
    return run


def _sum_partials(partials: pa.Table) -> pa.Table:
    total = 0.0
    for sums in partials.column("sums"):
        total = total + np.frombuffer(sums.as_buffer())
    return pa.Table.from_batches([_gram_row(partials["grp"][0].as_py(), partials["pattern"][0].as_py(), 0,
                                            pc.sum(partials["n"]).as_py(), total)])


def gram_statistics(train: DataFrame, designs: dict, spec: RidgeSpec) -> list[dict]:
    """Summed sufficient statistics per group and set of targets, collected.

    The bits of ``pattern`` name the targets that the rows count for: all, or one of those that
    a row with missing targets has.
    """
    rows = _columns(train, spec)
    tasks = rows.rdd.getNumPartitions()
    # √tasks buckets, so neither merge step holds more than about √tasks partials of one group.
    buckets = math.ceil(math.sqrt(tasks))
    partials = rows.mapInArrow(_gram_partials(designs, spec, buckets), GRAM_SCHEMA)
    partials = partials.groupBy("grp", "pattern", "bucket").applyInArrow(_sum_partials, GRAM_SCHEMA)
    out = []
    for r in partials.groupBy("grp", "pattern").applyInArrow(_sum_partials, GRAM_SCHEMA).collect():
        p, n_t = designs[r["grp"]].width(spec), len(spec.targets)
        parts = np.split(np.frombuffer(r["sums"]), np.cumsum([p, p * p, p * n_t, n_t]))
        out.append({"grp": r["grp"], "pattern": r["pattern"], "n": r["n"], **dict(zip(("sz", "zz", "zy", "sy", "syy"), parts))})
    return out


# ---------------------------------------------------------------- step 3: solve

@dataclass
class Decomposition:
    """Eigen-decomposition of one centred Gram matrix and the means it was centred on."""

    n: int
    zbar: np.ndarray
    lam: np.ndarray
    u: np.ndarray


@dataclass
class TargetSystem:
    """One (group, target) problem expressed in the eigenbasis of its Gram matrix."""

    group: str
    target: str
    key: tuple               # patterns whose rows train this target
    n: int
    ybar: float
    c: np.ndarray | None     # Uᵀ(Zᵀy − n z̄ ȳ)


def solve_systems(stats: list, designs: dict, spec: RidgeSpec):
    """Decompose each group's centred Gram matrix once per distinct training set."""
    by_group: dict = {}
    for r in stats:
        by_group.setdefault(r["grp"], []).append(r)
    decomps: dict = {}
    systems: dict = {}
    n_t = len(spec.targets)
    for g, rows in by_group.items():
        p = designs[g].width(spec)
        for ti, t in enumerate(spec.targets):
            use = [r for r in rows if (int(r["pattern"]) >> ti) & 1]
            if not use:
                continue
            key = tuple(sorted(int(r["pattern"]) for r in use))
            n = sum(int(r["n"]) for r in use)
            sy = sum(np.asarray(r["sy"])[ti] for r in use)
            ybar = sy / n
            if (g, key) not in decomps:
                sz = sum(np.asarray(r["sz"]) for r in use)
                zz = sum(np.asarray(r["zz"]).reshape(p, p) for r in use)
                zbar = sz / n
                s = zz - n * np.outer(zbar, zbar)
                s = (s + s.T) / 2.0
                lam, u = np.linalg.eigh(s)
                decomps[(g, key)] = Decomposition(n, zbar, np.clip(lam, 0.0, None), u)
            dec = decomps[(g, key)]
            zy = sum(np.asarray(r["zy"]).reshape(p, n_t)[:, ti] for r in use)
            c = dec.u.T @ (zy - n * dec.zbar * ybar)
            systems[(g, t)] = TargetSystem(g, t, key, n, ybar, c)
    return decomps, systems


def coefficients(dec: Decomposition, sys: TargetSystem, alpha: float) -> np.ndarray:
    """Ridge coefficients at penalty ``alpha``: U (Λ + αI)⁻¹ c."""
    return dec.u @ (sys.c / (dec.lam + alpha))


# ---------------------------------------------------------------- step 4: leave-one-out

LOO_PARTIAL_SCHEMA = "grp string, target string, alpha_index int, sse double, rows long"


def _loo_partials(payload, spec: RidgeSpec, trains: dict[str, list[str]] | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        designs, decomps, systems = payload.value
        alphas = np.asarray(spec.alphas)
        sse: dict = {}
        rows: dict = {}
        for own, x, texts, y in _group_blocks(batches, spec):
            present = ~np.isnan(y)
            for g in trains.get(own, []) if trains else [own]:
                d = designs.get(g)
                if d is None:
                    continue
                z = design_matrix(x, texts, d, spec)
                projected: dict = {}
                for ti, t in enumerate(spec.targets):
                    sys, m = systems.get((g, t)), present[:, ti]
                    if sys is None or sys.n < 2 or not m.any():
                        continue
                    if sys.key not in projected:
                        dec = decomps[(g, sys.key)]
                        inv = 1.0 / (dec.lam[:, None] + alphas)                       # (p, A)
                        same = [s for s in (systems.get((g, t)) for t in spec.targets) if s and s.key == sys.key]
                        r = (z - dec.zbar) @ dec.u
                        fits = r @ np.hstack([s.c[:, None] * inv for s in same])      # all targets at once
                        np.multiply(r, r, out=r)
                        projected[sys.key] = (1.0 - 1.0 / sys.n - r @ inv,            # 1 − h: (rows, A)
                                              dict(zip([s.target for s in same], np.split(fits, len(same), axis=1))))
                    rest, fits = projected[sys.key]
                    e = (y[:, ti] - sys.ybar)[:, None] - fits[t]
                    e = e / rest if m.all() else e[m] / rest[m]
                    sse[(g, t)] = sse.get((g, t), 0.0) + (e * e).sum(axis=0)
                    rows[(g, t)] = rows.get((g, t), 0) + int(m.sum())
        for (g, t), own in sse.items():
            n = len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([g] * n), pa.array([t] * n), pa.array(np.arange(n, dtype=np.int32)), pa.array(own),
                 pa.array([rows[(g, t)]] * n, pa.int64())], ["grp", "target", "alpha_index", "sse", "rows"])
    return run


def loo_errors(train: DataFrame, spark: SparkSession, designs, decomps, systems,
               spec: RidgeSpec, trains: dict[str, list[str]] | None = None) -> dict:
    """Mean squared leave-one-out error per (group, target, alpha index).

    ``trains`` names the models that the rows of each group belong to, where that is not
    just the group's own model.
    """
    payload = spark.sparkContext.broadcast((designs, decomps, systems))
    try:
        partials = _columns(train, spec).mapInArrow(_loo_partials(payload, spec, trains), LOO_PARTIAL_SCHEMA)
        summed = partials.groupBy("grp", "target", "alpha_index").agg(
            F.sum("sse").alias("sse"), F.sum("rows").alias("rows")).collect()
    finally:
        payload.unpersist()
    return {(r["grp"], r["target"], r["alpha_index"]): r["sse"] / r["rows"] for r in summed}


# ---------------------------------------------------------------- fitting entry points

@dataclass
class RidgeFit:
    """Everything a fit learnt: designs, decompositions, per-target systems, LOO errors."""

    designs: dict
    decomps: dict
    systems: dict
    loo: dict

    def loo_table(self, spark: SparkSession, spec: RidgeSpec) -> DataFrame:
        rows = []
        for (g, t), sys in sorted(self.systems.items()):
            if sys.n < 2:
                continue
            errs = [(self.loo[(g, t, i)], a, i) for i, a in enumerate(spec.alphas)]
            best = min(errs)[2]
            rows += [(g, t, float(a), float(e), int(sys.n), i == best) for e, a, i in
                     sorted(errs, key=lambda x: x[2])]
        return spark.createDataFrame(rows, LOO_SCHEMA)

    def model_rows(self, spec: RidgeSpec, alpha: float | None = None) -> list[tuple]:
        """One row per (group, target); ``alpha`` fixes the penalty instead of choosing."""
        out = []
        for (g, t), sys in sorted(self.systems.items()):
            d = self.designs[g]
            names = d.names(spec)
            means = d.mean_vector(spec)
            dec = self.decomps[(g, sys.key)]
            if sys.n < 2 and alpha is None:
                out.append((g, t, None, float(sys.ybar), [0.0] * len(names), names, means,
                            int(sys.n), None))
                continue
            if alpha is None:
                errs = [(self.loo[(g, t, i)], a) for i, a in enumerate(spec.alphas)]
                mse, a = min(errs)
            else:
                a, mse = alpha, None
            beta = coefficients(dec, sys, a)
            xbar = np.concatenate([d.shift, np.zeros(len(names) - len(d.shift))]) + dec.zbar
            b = sys.ybar - float(xbar @ beta)
            out.append((g, t, float(a), float(b), beta.tolist(), names, means, int(sys.n),
                        None if mse is None else float(mse)))
        return out


def fit(train: DataFrame, spark: SparkSession, spec: RidgeSpec, with_loo: bool = True) -> RidgeFit:
    """Fit every (group, target) of ``train`` (rows already restricted to training rows)."""
    designs = build_designs(train, spec)
    stats = gram_statistics(train, designs, spec)
    decomps, systems = solve_systems(stats, designs, spec)
    loo = loo_errors(train, spark, designs, decomps, systems, spec) if with_loo else {}
    return RidgeFit(designs, decomps, systems, loo)


def model_table(spark: SparkSession, fitted: RidgeFit, spec: RidgeSpec,
                alpha: float | None = None) -> DataFrame:
    """The model table (one row per group and target); ``alpha`` fixes the penalty."""
    return spark.createDataFrame(fitted.model_rows(spec, alpha), MODEL_SCHEMA)


# ---------------------------------------------------------------- scoring

@dataclass
class GroupModel:
    """One group's coefficients, with a column for each target; zeros where there is no model."""

    means: np.ndarray
    numeric: np.ndarray
    levels: list[tuple[list[str], np.ndarray]]  # per categorical
    intercept: np.ndarray
    fitted: np.ndarray  # which targets have a model


def _group_models(models: DataFrame, spec: RidgeSpec) -> dict[str, GroupModel]:
    """The model table by group: a row per group and target, however many rows were learnt from."""
    rows: dict[str, list] = {}
    for r in models.where(F.col("target").isin(spec.targets)).collect():
        rows.setdefault(r["POSITION"], []).append(r)
    found = {}
    for group, own in rows.items():
        means = dict(zip(own[0]["feature_names"], own[0]["means"]))
        names = [name for name in own[0]["feature_names"] if name not in set(spec.numeric)]
        coef = {spec.targets.index(r["target"]): dict(zip(r["feature_names"], r["coef"])) for r in own}
        table = lambda features: np.array([[coef.get(t, {}).get(f, 0.0) for t in range(len(spec.targets))]
                                           for f in features]).reshape(-1, len(spec.targets))
        levels = []
        for c in spec.categoricals:
            keys = [name for name in names if name.startswith(c + spec.level_sep)]
            levels.append(([key[len(c + spec.level_sep):] for key in keys], table(keys)))
        intercept = np.zeros(len(spec.targets))
        for r in own:
            intercept[spec.targets.index(r["target"])] = r["intercept"]
        found[group] = GroupModel(np.array([means.get(c) or 0.0 for c in spec.numeric]), table(spec.numeric), levels, intercept,
                                  np.array([t in coef for t in range(len(spec.targets))]))
    return found


def score(rows: DataFrame, models: DataFrame, spec: RidgeSpec, suffix: str = "_PREDICT") -> DataFrame:
    """Add ``<target><suffix>`` to every row from its group's model; no model → null.

    The model table was put together on the driver by the fit, so it is small whatever the
    number of rows, and goes to every task. There a batch of rows is one matrix product.
    Only the features are handed over for it, and only of rows that are still wanted.
    """
    found = _group_models(models, spec)

    def predict(groups: pa.Array, *columns: pa.Array) -> pa.Array:
        width = len(columns) - len(spec.categoricals)
        x, missing = _features(columns[:width], len(groups))
        out, none = np.zeros((len(groups), len(spec.targets))), np.ones((len(groups), len(spec.targets)), bool)
        for group, at in _places(groups):
            model = found.get(group)
            if model is None:
                continue
            value = np.where(missing[at], model.means, x[at]) @ model.numeric + model.intercept
            for texts, (levels, coef) in zip(columns[width:], model.levels):
                codes = _codes(texts.take(pa.array(at)), levels)
                value += np.vstack([coef, np.zeros(len(spec.targets))])[codes]  # -1 is the row of zeros
            out[at], none[at] = value, ~model.fitted
        return pa.StructArray.from_arrays([pa.array(out[:, t], mask=none[:, t]) for t in range(len(spec.targets))], spec.targets)

    kind = T.StructType([T.StructField(t, T.DoubleType()) for t in spec.targets])
    scored = rows.withColumn("_scores", F.arrow_udf(predict, kind)(*_inputs(rows, spec)))
    return scored.select(*rows.columns, *[F.col("_scores")[t].alias(f"{t}{suffix}") for t in spec.targets])
