"""Feature table, per-position ridge models, and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast import schemas
from courtcast.operators import ridge
from courtcast.operators import windows as W

PACKED_FEATURES = "WINDOW_FEATURES"


def model_spec(alphas=None) -> ridge.RidgeSpec:
    """The forecasting problem: 140 window features, three categoricals, six targets."""
    return ridge.RidgeSpec(
        numeric=schemas.window_feature_names(),
        categoricals=list(schemas.CATEGORICALS),
        targets=list(schemas.TARGETS),
        alphas=list(alphas or schemas.ALPHAS),
        group="POSITION",
        packed=PACKED_FEATURES,
    )


def build_feature_table(timeline: DataFrame) -> DataFrame:
    """The timeline with the 140 window features of every statistic beside each row.

    Windows are keyed by (POSITION, PLAYER_ID): a player listed at two positions
    has two independent series, so a lag never returns the same game from the
    other copy.
    """
    return W.with_features(timeline, schemas.STATS)


def build_packed_features(timeline: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The timeline, or its columns ``keep``, with the same 140 features in one column, as the models read them."""
    return W.with_packed_features(timeline, schemas.STATS, PACKED_FEATURES, keep=keep)


def persist(df: DataFrame, name: str = "features") -> DataFrame:
    """Materialise ``df`` once as parquet under the session's shared checkpoint folder.

    The read-back cuts lineage (a lost executor re-reads files instead of
    recomputing windows), is computed exactly once, and lets each later pass of
    the fit read only the columns it needs.
    """
    from courtcast.session import scratch_path
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def training_rows(features: DataFrame) -> DataFrame:
    """Past games only; upcoming placeholders are scored but never trained on."""
    return features.where(F.col("FUTURE_GAME") == 0)


def impute_means(features: DataFrame, spec: ridge.RidgeSpec | None = None) -> DataFrame:
    """(POSITION, feature, mean, n) over past rows for the 140 window features."""
    spec = spec or model_spec()
    return ridge.group_means(training_rows(features), spec).select(
        "POSITION", "feature", "mean", "n")


def one_hot_levels(features: DataFrame, spec: ridge.RidgeSpec | None = None) -> DataFrame:
    """(POSITION, column, level, level_index): sorted levels of each categorical."""
    spec = spec or model_spec()
    return ridge.category_levels(training_rows(features), spec).select(
        "POSITION", "column", "level", "level_index")


def model_r2(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """In-sample R² of each (position, target) model on its training rows."""
    values = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("y"), F.col(f"{t}_PREDICT").alias("p"))
                       for t in schemas.TARGETS])
    rows = predictions.where(F.col("FUTURE_GAME") == 0).select("POSITION", F.inline(values)).where("y IS NOT NULL")
    g = rows.groupBy("POSITION", "target").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("y") - F.col("p")) ** 2).alias("mse"),
        F.var_pop("y").alias("var"))
    out = g.join(models.select("POSITION", "target"), ["POSITION", "target"], "left_semi")
    return out.select("POSITION", "target", "n",
                      F.when(F.col("var") > 0, 1 - F.col("mse") / F.col("var")).alias("r2"))


def _one_hot_levels_sql() -> str:
    from courtcast.plans.timeline import TIMELINE_CTE_SQL
    parts = " UNION ".join(
        f"SELECT DISTINCT POSITION, '{c}' AS \"column\", CAST({c} AS VARCHAR) AS level FROM timeline "
        f"WHERE FUTURE_GAME = 0 AND {c} IS NOT NULL" for c in schemas.CATEGORICALS)
    return (TIMELINE_CTE_SQL + f" SELECT POSITION, \"column\", level, CAST(row_number() OVER "
            f"(PARTITION BY POSITION, \"column\" ORDER BY level) - 1 AS INTEGER) AS level_index "
            f"FROM ({parts})")


def _impute_means_sql() -> str:
    from courtcast.plans.series import FEATURES_CTE_SQL
    parts = " UNION ALL ".join(
        f"SELECT POSITION, '{f}' AS feature, avg({f}) AS mean, count({f}) AS n FROM features "
        f"WHERE FUTURE_GAME = 0 GROUP BY POSITION" for f in schemas.window_feature_names())
    return FEATURES_CTE_SQL + " " + parts


# Reference SQL (DuckDB): sorted category levels and per-position feature means.
ONE_HOT_LEVELS_SQL = _one_hot_levels_sql()
IMPUTE_MEANS_SQL = _impute_means_sql()
