"""Per-player series features over the timeline, one job per feature family.

A series is one player's rows at one position ordered by game date with the
upcoming placeholder last; each job returns one row per timeline row keyed by
(PLAYER_ID, POSITION, GAME_DATE, FUTURE_GAME).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast import schemas
from courtcast.operators import windows as W
from courtcast.plans.timeline import TIMELINE_CTE_SQL

KEY = schemas.SERIES_KEY
STATS = schemas.STATS


def _series(spark: SparkSession, data_dir: str, cols) -> DataFrame:
    from courtcast.plans.pipeline import Pipeline
    return Pipeline(spark, data_dir).timeline.select(*KEY, *cols)


def game_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-based position of each row in its series."""
    return _series(spark, data_dir, [W.game_number().cast("int").alias("GAME_NUMBER")])


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each statistic including the current game."""
    return _series(spark, data_dir, [W.running_sum(s).alias(f"{s}_CUMSUM") for s in STATS])


def running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career-to-date mean with (over game number) and without the current game."""
    cols = []
    for s in STATS:
        cols += [W.running_mean_inclusive(s).alias(f"{s}_AVG"), W.mean_prior(s).alias(f"{s}_AVG_PRIOR")]
    return _series(spark, data_dir, cols)


def recent_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of the four nearest earlier games."""
    return _series(spark, data_dir, [W.recent_mean(s).alias(f"{s}_RECENT") for s in STATS])


def recent_mean_gaussian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian-weighted mean of the four nearest earlier games.

    The four lags of each statistic are window functions evaluated once; the
    weighted mean is arithmetic on them in a second projection.
    """
    lags = _series(spark, data_dir, [W.lag_k(s, k).alias(f"{s}_L{k}") for s in STATS for k in (1, 2, 3, 4)])
    return lags.select(*KEY, *[W.gaussian_from_lags([F.col(f"{s}_L{k}") for k in (1, 2, 3, 4)]).alias(
        f"{s}_RECENT_G") for s in STATS])


def prev_vs_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statistic at the previous meeting with the same opponent."""
    return _series(spark, data_dir,
                   [W.prev_vs_opponent(s).alias(f"{s}_PREV_VS_OPP") for s in STATS])


def prev3_vs_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over up to three earlier meetings with the same opponent."""
    return _series(spark, data_dir,
                   [W.prev3_vs_opponent(s).alias(f"{s}_PREV3_VS_OPP") for s in STATS])


# Reference SQL (DuckDB) for the series jobs, over the timeline CTE chain.
_W = "PARTITION BY POSITION, PLAYER_ID ORDER BY GAME_DATE, FUTURE_GAME, GAME_ID"
_WO = "PARTITION BY POSITION, PLAYER_ID, OPPONENT ORDER BY GAME_DATE, FUTURE_GAME, GAME_ID"
_KEYS = "PLAYER_ID, POSITION, GAME_DATE, FUTURE_GAME"
_ALL_BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_TO_NOW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_G = W.gaussian_weights(4, 3.0)


def _sql(cols: list[str]) -> str:
    return f"{TIMELINE_CTE_SQL} SELECT {_KEYS}, {', '.join(cols)} FROM timeline"


def _cumsum(s: str) -> str:
    return f"CASE WHEN {s} IS NOT NULL THEN sum({s}) OVER ({_W} {_TO_NOW}) END"


def _gauss(s: str) -> str:
    num = " + ".join(f"coalesce(lag({s}, {k}) OVER ({_W}) * {g!r}, 0)" for k, g in enumerate(_G, 1))
    den = " + ".join(f"CASE WHEN lag({s}, {k}) OVER ({_W}) IS NOT NULL THEN {g!r} ELSE 0 END"
                     for k, g in enumerate(_G, 1))
    return f"CASE WHEN ({den}) > 0 THEN ({num}) / ({den}) END"


GAME_NUMBER_SQL = _sql([f"CAST(row_number() OVER ({_W}) AS INTEGER) AS GAME_NUMBER"])
RUNNING_SUM_SQL = _sql([f"{_cumsum(s)} AS {s}_CUMSUM" for s in STATS])
RUNNING_MEAN_SQL = _sql([c for s in STATS for c in (
    f"{_cumsum(s)} / row_number() OVER ({_W}) AS {s}_AVG",
    f"avg({s}) OVER ({_W} {_ALL_BEFORE}) AS {s}_AVG_PRIOR")])
RECENT_MEAN_SQL = _sql([f"avg({s}) OVER ({_W} ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS {s}_RECENT"
                        for s in STATS])
RECENT_MEAN_GAUSSIAN_SQL = _sql([f"{_gauss(s)} AS {s}_RECENT_G" for s in STATS])
PREV_VS_OPPONENT_SQL = _sql([f"lag({s}, 1) OVER ({_WO}) AS {s}_PREV_VS_OPP" for s in STATS])
PREV3_VS_OPPONENT_SQL = _sql([
    f"avg({s}) OVER ({_WO} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS {s}_PREV3_VS_OPP"
    for s in STATS])

# The model's 140 window features per timeline row, as a CTE named "features".
FEATURES_CTE_SQL = TIMELINE_CTE_SQL + ", features AS (SELECT *, " + ", ".join(
    [f"lag({s}, {k}) OVER ({_W}) AS {s}_LAG{k}" for k in (1, 2, 3) for s in STATS]
    + [f"avg({s}) OVER ({_W} {_ALL_BEFORE}) AS {s}_AVG_PRIOR" for s in STATS]
    + [f"{_gauss(s)} AS {s}_RECENT_G" for s in STATS]
    + [f"lag({s}, 1) OVER ({_WO}) AS {s}_PREV_VS_OPP" for s in STATS]
    + [f"avg({s}) OVER ({_WO} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS {s}_PREV3_VS_OPP"
       for s in STATS]) + " FROM timeline)"


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's 140 window features beside each timeline row's key.

    Lags 1-3, prior career mean, Gaussian recent mean, and the previous and
    last-three meetings with the same opponent, for each of the 20 statistics.
    """
    from courtcast.plans.models import build_feature_table
    from courtcast.plans.pipeline import Pipeline
    features = build_feature_table(Pipeline(spark, data_dir).timeline)
    return features.select(*KEY, *schemas.window_feature_names())


# Reference SQL (DuckDB): the 140 window features per timeline row.
FEATURE_TABLE_SQL = FEATURES_CTE_SQL + " SELECT " + ", ".join(
    KEY + schemas.window_feature_names()) + " FROM features"
