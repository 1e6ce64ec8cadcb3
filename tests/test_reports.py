"""Report stages on small built prediction rows."""

import datetime as dt

from pyspark.sql import functions as F

from courtcast import schemas
from courtcast.plans import audits

D1, D2, D3 = dt.date(2024, 1, 5), dt.date(2024, 4, 20), dt.date(2025, 3, 1)


def predictions(spark):
    cols = ["PLAYER_NAME", "PLAYER_ID", "GAME_DATE", "OPPONENT", "PLAYOFFS", "FUTURE_GAME", "POSITION",
            "SEASON_ID"] + schemas.TARGETS + [f"{t}_PREDICT" for t in schemas.TARGETS]
    def row(name, pid, d, opp, po, fut, pos, season, actual, pred):
        return (name, pid, d, opp, po, fut, pos, season, *([actual] * 6), *([pred] * 6))
    # Made-up rows for the test: one player at two positions, a future game, a null opponent.
    rows = [row("Ann", 1, D1, "XX", 0, 0, "G", "2023-24", 10.0, 12.0),
            row("Ann", 1, D1, "XX", 0, 0, "F", "2023-24", 10.0, 14.0),
            row("Ann", 1, D3, "YY", 1, 1, "G", None, None, 20.0),
            row("Ann", 1, D3, "YY", 1, 1, "F", None, None, 24.0),
            row("Bob", 2, D2, None, 1, 0, "C", "2023-24", 4.0, None)]
    schema = ", ".join(f"{c} {t}" for c, t in zip(cols, ["string", "long", "date", "string", "int", "int",
                                                         "string", "string"] + ["double"] * 12))
    return spark.createDataFrame(rows, schema)


def test_prediction_errors(spark):
    pe = {(r.POSITION, r.STAT): r for r in audits.prediction_errors(predictions(spark)).collect()}
    assert pe[("G", "PTS")].mae == 2.0 and pe[("F", "PTS")].bias == 4.0
    assert ("C", "PTS") not in pe


def test_prediction_hit_rate_every_market(spark):
    # Made-up settled lines for the test. Ann's averaged prediction is 13: a miss at 11.5,
    # a hit at 14.5, a push that is not counted, and a REB line equal to the prediction.
    outcomes = spark.createDataFrame(
        [(1, "PTS", "Ann", D1, 11.5, 10.0, "UNDER"), (2, "PTS", "Ann", D1, 14.5, 10.0, "UNDER"),
         (3, "PTS", "Ann", D1, 10.0, 10.0, "PUSH"), (1, "REB", "Ann", D1, 13.0, 10.0, "UNDER"),
         (1, "PA", "Ann", D1, 20.0, 25.0, "OVER")],
        "crawl_id long, STAT string, PLAYER string, GAME_DATE date, LINE double, ACTUAL double, OUTCOME string")
    rate = {r.STAT: (r.n, r.hits, r.hit_rate) for r in
            audits.prediction_hit_rate(outcomes, predictions(spark)).collect()}
    assert set(rate) == set(schemas.TARGETS)
    assert rate["PTS"] == (2, 1, 0.5)
    assert rate["REB"] == (0, 0, None)
    assert rate["AST"] == (0, 0, None)
