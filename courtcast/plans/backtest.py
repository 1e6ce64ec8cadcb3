"""Walk-forward backtest of the per-position models.

For each cut-off date the models are refitted on past games before it and scored on the games
from it up to the next cut-off, so every scored game is out of sample. Imputation means and
category levels are also learnt before the cut-off. All cut-offs are fitted together from
running sums (``operators.rolling_ridge``).

The window features only read earlier games, so features of a scored game never see it or
anything after it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast import schemas
from courtcast.operators import ridge, rolling_ridge
from courtcast.plans import models


def season_starts(features: DataFrame) -> list:
    """Default cut-offs: the first regular-season game date of every season but the first."""
    starts = (features.where((F.col("FUTURE_GAME") == 0) & (F.col("PLAYOFFS") == 0))
              .groupBy("SEASON_ID").agg(F.min("GAME_DATE").alias("d")).orderBy("d").collect())
    return [r["d"] for r in starts][1:]


def out_of_sample(features: DataFrame, cutoffs: list | None = None) -> tuple[DataFrame, DataFrame]:
    """Past games from the first cut-off on, each with the predictions of the last models before it.

    Also returns the models, keyed like the games' ``BT_KEY`` in their POSITION column. By
    default the models are refitted at the start of every season.
    """
    cutoffs = sorted(cutoffs) if cutoffs else season_starts(features)
    spec = models.model_spec()
    period = sum((F.col("GAME_DATE") >= F.lit(c).cast("date")).cast("int") for c in cutoffs) if cutoffs else F.lit(0)
    games = features.where(F.col("FUTURE_GAME") == 0).withColumn("period", period)
    fitted = rolling_ridge.fit_at_cutoffs(games, cutoffs, spec, "period") if cutoffs else ridge.RidgeFit({}, {}, {}, {})
    table = ridge.model_table(features.sparkSession, fitted, spec)
    cutoff = F.get(F.array(*[F.lit(c).cast("date") for c in cutoffs]).cast("array<date>"), F.col("period") - 1)
    scored = games.where("period > 0").withColumn("cutoff", cutoff).withColumn(
        "BT_KEY", F.concat_ws(rolling_ridge.SEP, F.col("cutoff").cast("string"), F.col("POSITION")))
    return ridge.score(scored, table, replace(spec, group="BT_KEY")), table


def walk_forward(features: DataFrame, spark: SparkSession, cutoffs: list | None = None) -> DataFrame:
    """Out-of-sample error per cut-off, position and target.

    Columns: cutoff, POSITION, target, n_train, n_test, mae, rmse, bias, r2
    (r2 against the test rows' own mean; null when they have no spread).
    """
    scored, table = out_of_sample(features, cutoffs)
    pairs = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("y"),
                               F.col(f"{t}_PREDICT").alias("p")) for t in schemas.TARGETS])
    long = scored.select("cutoff", "POSITION", "BT_KEY", F.inline(pairs)).where(
        F.col("y").isNotNull() & F.col("p").isNotNull())
    err = F.col("p") - F.col("y")
    g = long.groupBy("cutoff", "POSITION", "BT_KEY", "target").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(err).alias("bias"),
        F.avg(err * err).alias("_mse"), F.var_pop("y").alias("_var"))
    n_train = table.select(F.col("POSITION").alias("BT_KEY"), "target", F.col("n").alias("n_train"))
    out = g.join(n_train, ["BT_KEY", "target"], "left")
    return out.select("cutoff", "POSITION", "target", "n_train", "n_test", "mae", "rmse", "bias",
                      F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var")).alias("r2"))
