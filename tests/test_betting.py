"""Betting results and bet values worked out by hand on a few made-up games."""

import datetime as dt

import pytest

from courtcast import schemas
from courtcast.plans import betting

DAY = dt.date(2025, 2, 1)
STATS = " double, ".join(schemas.TARGETS) + " double"
FORECASTS = " double, ".join(f"{t}_PREDICT" for t in schemas.TARGETS) + " double"


def stats(**given):
    return tuple(float(given[t]) if given.get(t) is not None else None for t in schemas.TARGETS)


@pytest.fixture(scope="module")
def logs(spark):
    rows = [(k, f"g{k}", f"Player {k}", DAY, "AAA", *stats(PTS=20 + k, REB=5, AST=4, STL=None)) for k in range(6)]
    return spark.createDataFrame(rows, f"PLAYER_ID long, GAME_ID string, PLAYER_NAME string, GAME_DATE date, "
                                       f"TEAM_ABBREVIATION string, {STATS}")


def test_bets_are_settled_at_the_last_line_of_each_game(spark, logs):
    line = lambda crawl, k, stat, at, over, under: (crawl, stat, f"Player {k}", at, over, under, "AAA", "BBB", DAY)
    history = spark.createDataFrame([
        line(1, 0, "PTS", 10.5, 150, -200), line(2, 0, "PTS", 19.5, -200, 150),  # over at 20: hit, wins 0.5
        line(1, 1, "PTS", 21.0, 100, -110),  # over at 21: push
        line(1, 2, "PTS", 23.5, 120, -120),  # over at 22: miss
        line(1, 3, "PTS", 30.5, None, 110),  # under at 23: hit, wins 1.1
        line(1, 4, "PTS", 1.5, None, -110),  # over, but without a price
        line(1, 5, "PTS", 1.5, 50, -110),  # over at a price that cannot be
        line(1, 0, "PR", 30.5, 100, -125),  # 28 forecast, 25 scored: under, wins 0.8
        line(1, 1, "SB", 0.5, 100, 100),  # a part has neither result nor forecast
        line(1, 2, "REB", 6.0, 100, 100),  # the forecast equals the line
    ], "crawl_id long, STAT string, PLAYER string, LINE double, OVER int, UNDER int, AWAY string, HOME string, GAME_DATE date")
    # Player 0 is listed at two positions, whose forecasts are averaged.
    forecast = lambda k, points: (k, f"g{k}", *stats(PTS=points, REB=6))
    scored = spark.createDataFrame([forecast(0, 20), forecast(0, 24), *[forecast(k, 25) for k in range(1, 6)]],
                                   f"PLAYER_ID long, GAME_ID string, {FORECASTS}")
    found = {r.STAT: r for r in betting.build_betting_backtest(history, logs, scored).collect()}
    assert set(found) == set(schemas.MARKETS)
    points = found["PTS"]
    assert (points.n, points.pushes, points.hits) == (4, 1, 2)
    assert (points.hit_rate, points.profit, points.roi) == pytest.approx((2 / 3, 0.6, 0.15))
    assert (found["PR"].n, found["PR"].hits, found["PR"].profit) == (1, 1, pytest.approx(0.8))
    for market in ("SB", "REB", "BLK"):
        assert tuple(found[market])[1:] == (0, 0, 0, None, 0, None)


def test_bet_value_from_past_errors(spark):
    upcoming = spark.createDataFrame(
        [(1, "One", DAY, 1, *stats(PTS=20, REB=5)), (2, "Two", DAY, 1, *stats(PTS=20)), (1, "One", DAY, 0, *stats(PTS=99))],
        f"PLAYER_ID long, PLAYER_NAME string, GAME_DATE date, FUTURE_GAME int, {FORECASTS}")
    lines = spark.createDataFrame([("PTS", "One", 21.0, 150, -200), ("PR", "One", 20.5, None, 40), ("PTS", "Two", 19.5, 100, 100),
                                   ("REB", "Two", 4.5, 100, 100), ("AST", "One", 4.5, 100, 100), ("REB", "One", None, 100, 100)],
                                  "STAT string, PLAYER string, LINE double, OVER int, UNDER int")
    errors = [-3, 1, 2, 2]  # with a forecast of 20 and a line of 21: under, tie, over, over
    past = spark.createDataFrame([(1, f"g{k}", *stats(PTS=15 + e, REB=None if k else 4), *stats(PTS=15, REB=4)) for k, e in enumerate(errors)],
                                 f"PLAYER_ID long, GAME_ID string, {STATS}, {FORECASTS}")
    found = {(r.PLAYER_ID, r.STAT): r for r in betting.build_bet_value(upcoming, lines, past).collect()}
    assert set(found) == {(1, "PTS"), (1, "PR"), (2, "PTS")}
    one = found[1, "PTS"]
    assert (one.n, one.p_over, one.p_under) == (4, 0.5, 0.25)
    assert (one.ev_over, one.ev_under) == pytest.approx((0.5 * 1.5 - 0.25, 0.25 * 0.5 - 0.5))
    both = found[1, "PR"]  # one game has both parts; neither price can be used
    assert (both.PREDICT, both.n, both.p_over, both.ev_over, both.ev_under) == (25, 1, 1, None, None)
    assert tuple(found[2, "PTS"])[6:] == (0, None, None, None, None)
