"""Absences and name matching on hand-worked cases; players and games are made up for the test."""

from datetime import date

from courtcast.functions.names import fold_name
from courtcast.plans.scouting import line_player_match, player_absences


def test_folded_names():
    assert fold_name("Luka Dončić") == fold_name("LUKA  DONCIC") == "lukadoncic"
    assert fold_name("Al O'Neal Jr.") == fold_name("Al O’Neal") == "aloneal"
    assert fold_name("Jr.") == "jr" and fold_name(None) == fold_name("--") == ""


def test_listed_names_find_their_players(spark):
    day = date(2024, 1, 10)
    games = [(1, "Jo Né", date(2024, 1, 1), "1", "AAA"),
             (2, "Jo Ne II", date(2024, 1, 2), "2", "BBB"),
             (3, "Al Ray", date(2024, 1, 3), "3", "AAA"), (3, "Al Ray", date(2024, 1, 5), "4", "CCC"),
             (4, "Old Man", date(2023, 1, 9), "5", "AAA"), (5, "Last Day", date(2023, 1, 10), "6", "AAA"),
             (6, "Same Day", day, "7", "AAA"), (6, "Same Day", date(2024, 1, 11), "8", "CCC")]
    logs = spark.createDataFrame(games, "PLAYER_ID long, PLAYER_NAME string, GAME_DATE date, GAME_ID string, TEAM_ABBREVIATION string")
    listed = [("Jo Ne", day, "AAA", "BBB"), ("Jo Ne", day, "AAA", "CCC"), ("Al Ray", day, "AAA", "BBB"),
              ("Al Ray", day, "CCC", "BBB"), ("Old Man", day, "AAA", "BBB"), ("Last Day", day, "AAA", "BBB"),
              ("Same Day", day, "BBB", "AAA"), ("Jo Ne", None, "AAA", "BBB"), ("--", day, "AAA", None)]
    lines = spark.createDataFrame(listed * 2, "PLAYER string, GAME_DATE date, AWAY string, HOME string")
    found = {tuple(r[:4]): (r.status, r.PLAYER_ID, r.candidates) for r in line_player_match(lines, logs).collect()}
    none = ("UNMATCHED", None, [])
    one = lambda k: ("MATCHED", k, [k])
    assert [found.pop(row) for row in listed] == [
        ("AMBIGUOUS", None, [1, 2]), one(1), none, one(3), none, one(5), one(6), none, none]
    assert not found


def test_absences_end_with_a_return_a_trade_or_the_season(spark):
    day = lambda d: date(2024, 1, d)
    rows = [(9, "AAA", d) for d in range(1, 9)] + [(8, "BBB", d) for d in range(1, 9)]  # these two never miss
    rows += [(1, "AAA", d) for d in (2, 3, 6)]  # misses days 4-5, then 7-8; not day 1, before the first game
    rows += [(2, "AAA", 1), (2, "BBB", 4), (2, "BBB", 5), (2, "BBB", 8)]  # traded; on day 4 the old team's game has the lower id
    logs = spark.createDataFrame([(p, "2023-24", t, day(d), f"{t}{d}") for p, t, d in rows],
                                 "PLAYER_ID long, SEASON_ID string, TEAM_ABBREVIATION string, GAME_DATE date, GAME_ID string")
    found = sorted(tuple(r) for r in player_absences(logs).drop("SEASON_ID").collect())
    assert found == [(1, 1, "AAA", day(4), day(5), 2, day(6)), (1, 2, "AAA", day(7), day(8), 2, None),
                     (2, 1, "AAA", day(2), day(4), 3, day(4)), (2, 2, "BBB", day(6), day(7), 2, day(8))]
