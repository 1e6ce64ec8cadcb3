"""Series window features against hand-computed values (one player, null game, future row)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtcast.operators import windows as W
from courtcast.operators.packed import unpack

# Games 1..6 are past, game 4 has a missing value, game 7 is the upcoming placeholder.
SERIES = [(1, "A", 10.0), (2, "B", 20.0), (3, "A", 30.0), (4, "B", None), (5, "A", 50.0),
          (6, "A", 60.0), (7, "A", None)]


def frame(spark, position="G", player=1, shift=0):
    rows = [(player, position, dt.date(2024, 1, g + shift), 1 if g == 7 else 0, f"g{g}", opp, x)
            for g, opp, x in SERIES]
    return spark.createDataFrame(
        rows, "PLAYER_ID long, POSITION string, GAME_DATE date, FUTURE_GAME int, GAME_ID string, "
              "OPPONENT string, x double")


def series(spark, cols):
    df = frame(spark).select("GAME_DATE", *cols).orderBy("GAME_DATE")
    return [r for r in df.collect()]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return a == pytest.approx(b, abs=1e-6)


def check(spark, col, expected):
    got = [r[1] for r in series(spark, [col.alias("v")])]
    assert all(close(g, e) for g, e in zip(got, expected)), got


def test_game_number(spark):
    check(spark, W.game_number(), [1, 2, 3, 4, 5, 6, 7])


def test_lag(spark):
    check(spark, W.lag_k("x", 1), [None, 10, 20, 30, None, 50, 60])


def test_running_sum(spark):
    check(spark, W.running_sum("x"), [10, 30, 60, None, 110, 170, None])


def test_running_mean_inclusive(spark):
    check(spark, W.running_mean_inclusive("x"), [10, 15, 20, None, 22, 28.333333, None])


def test_mean_prior(spark):
    check(spark, W.mean_prior("x"), [None, 10, 15, 20, 20, 27.5, 34])


def test_recent_mean(spark):
    check(spark, W.recent_mean("x"), [None, 10, 15, 20, 20, 33.333333, 46.666667])


def test_recent_mean_gaussian(spark):
    check(spark, W.recent_mean_gaussian("x"),
          [None, 10, 14.722508, 19.636730, 20.363270, 33.207679, 46.792321])


def test_gaussian_weights():
    assert [round(w, 6) for w in W.gaussian_weights()] == [0.882497, 0.986207, 0.986207, 0.882497]


def test_prev_vs_opponent(spark):
    check(spark, W.prev_vs_opponent("x"), [None, None, 10, 20, 30, 50, 60])


def test_prev3_vs_opponent(spark):
    check(spark, W.prev3_vs_opponent("x"), [None, None, 10, 20, 20, 30, 46.666667])


def test_later_games_do_not_change_earlier_features(spark):
    base = frame(spark)
    changed = base.withColumn("x", F.when(F.col("GAME_ID") == "g5", F.lit(999.0)).otherwise(F.col("x")))
    cols = [c.alias(f"f{i}") for i, c in enumerate(W.feature_columns(["x"]))]
    a = base.select("GAME_ID", *cols).where("GAME_ID <= 'g5'").orderBy("GAME_ID").collect()
    cols = [c.alias(f"f{i}") for i, c in enumerate(W.feature_columns(["x"]))]
    b = changed.select("GAME_ID", *cols).where("GAME_ID <= 'g5'").orderBy("GAME_ID").collect()
    assert a == b


def test_second_position_is_an_independent_series(spark):
    both = frame(spark, "G").unionByName(frame(spark, "F"))
    cols = [c.alias(f"f{i}") for i, c in enumerate(W.feature_columns(["x"]))]
    out = both.select("POSITION", "GAME_ID", *cols)
    g = out.where("POSITION = 'G'").drop("POSITION").orderBy("GAME_ID").collect()
    f = out.where("POSITION = 'F'").drop("POSITION").orderBy("GAME_ID").collect()
    assert g == f
    cols = [c.alias(f"f{i}") for i, c in enumerate(W.feature_columns(["x"]))]
    alone = frame(spark, "G").select("GAME_ID", *cols).orderBy("GAME_ID").collect()
    assert g == alone


def test_partition_count_does_not_matter(spark):
    cols = [c.alias(f"f{i}") for i, c in enumerate(W.feature_columns(["x"]))]
    a = frame(spark).repartition(1).select("GAME_ID", *cols).orderBy("GAME_ID").collect()
    cols = [c.alias(f"f{i}") for i, c in enumerate(W.feature_columns(["x"]))]
    b = frame(spark).repartition(5).select("GAME_ID", *cols).orderBy("GAME_ID").collect()
    assert a == b


def test_packed_features_equal_the_window_functions(spark):
    rows = [(p, pos, dt.date(2024, 1, 1) + dt.timedelta(d) if d % 11 else None, int(d == 29), f"g{d:02}", "ABC"[d * d % 3] if d % 7 else None,
             None if (d + p) % 4 == 0 else float(d * p % 13), float("nan") if d == 25 else d / 7)
            for p in (1, 2, 3) for pos in ("G", None) for d in range(30 if p < 3 else 1)]
    df = spark.createDataFrame(rows, "PLAYER_ID long, POSITION string, GAME_DATE date, FUTURE_GAME int, GAME_ID string, "
                                     "OPPONENT string, x double, y double")
    key = ["PLAYER_ID", "POSITION", "GAME_ID"]
    want = {(r.PLAYER_ID, r.POSITION, r.GAME_ID): r[len(df.columns):] for r in W.with_features(df, ["x", "y"]).collect()}
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 7)  # series go on over several batches
    try:
        got = W.with_packed_features(df.coalesce(1), ["x", "y"], "packed").toArrow()
    finally:
        spark.conf.set(size, before)
    values, missing = unpack(got["packed"].combine_chunks())
    assert len(got) == len(want) == len(rows)
    for p, pos, game, own, gaps in zip(*(got[c].to_pylist() for c in key), values, missing):
        expected = want[p, pos, game]
        assert gaps.tolist() == [v is None for v in expected]
        assert own[~gaps].tolist() == pytest.approx([v for v in expected if v is not None], rel=1e-12, nan_ok=True)
