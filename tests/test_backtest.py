"""Walk-forward backtest: models see only games before their cut-off."""

import datetime as dt

from pyspark.sql import functions as F

from courtcast.operators import ridge
from courtcast.plans import backtest, models
from courtcast.plans.pipeline import Pipeline


def test_models_train_only_before_cutoff(spark, sf001):
    feats = Pipeline(spark, sf001).features
    cut = dt.date(2023, 10, 1)
    out = backtest.walk_forward(feats, spark, [cut]).collect()
    assert out and all(r.cutoff == cut for r in out)
    past = feats.where((F.col("FUTURE_GAME") == 0) & (F.col("GAME_DATE") < F.lit(cut)))
    direct = ridge.model_table(spark, ridge.fit(past, spark, models.model_spec()), models.model_spec())
    n = {(r.POSITION, r.target): r.n for r in direct.collect()}
    assert {(r.POSITION, r.target): r.n_train for r in out} == n
    later = feats.where((F.col("FUTURE_GAME") == 0) & (F.col("GAME_DATE") >= F.lit(cut)))
    scored = ridge.score(later, direct, models.model_spec())
    err = scored.where(F.col("PTS").isNotNull() & F.col("PTS_PREDICT").isNotNull()).groupBy(
        "POSITION").agg(F.avg(F.abs(F.col("PTS_PREDICT") - F.col("PTS"))).alias("mae")).collect()
    want = {r.POSITION: r.mae for r in err}
    got = {r.POSITION: r.mae for r in out if r.target == "PTS"}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)
