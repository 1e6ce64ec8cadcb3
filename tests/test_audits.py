"""Validation rules and feed audits on small box-score rows built by the test."""

import datetime as dt

from pyspark.sql import functions as F

from courtcast import schemas
from courtcast.plans import audits


def box(spark, rows):
    """rows: (player, game, team, matchup, arrival hour, {stat: value}); other stats 1.0."""
    out = []
    for pid, gid, team, matchup, hour, stats in rows:
        vals = {s: 1.0 for s in schemas.STATS}
        vals.update({"FGA": 2.0, "FG3A": 1.0, "FTA": 1.0, "FGM": 1.0, "FG3M": 1.0, "FTM": 1.0,
                     "OREB": 1.0, "DREB": 1.0, "REB": 2.0, "PTS": 4.0})
        vals.update(stats)
        out.append((2024, "Regular Season", "2024-25", pid, f"P{pid}", 1, team, gid, dt.date(2025, 1, 1),
                    matchup, "W", *[vals[s] for s in schemas.STATS], 0.0, 1,
                    dt.datetime(2025, 1, 2, hour)))
    return spark.createDataFrame(out, schemas.BOX_SCORES)


def test_quarantine_rules(spark):
    teams = spark.createDataFrame([(1, "AAA"), (2, "BBB")], "id long, abbreviation string")
    rows = box(spark, [
        (1, "g1", "AAA", "AAA vs. BBB", 1, {}),                                   # clean
        (2, "g1", "AAA", "AAA  @ BBB", 1, {}),                                    # doubled space
        (3, "g1", "OLD", "OLD @ BBB", 1, {}),                                     # well formed, unknown code
        (4, "g1", "AAA", "AAA @ ZZZ", 1, {}),                                     # unknown opponent
        (5, "g1", "AAA", "AAA @ BBB", 1, {s: None for s in schemas.STATS if s != "MIN"}),
        (6, "g1", "AAA", "AAA @ BBB", 1, {"FGM": 3.0, "PTS": 8.0}),               # made > attempts
        (7, "g1", "AAA", "AAA @ BBB", 1, {"REB": 5.0}),                            # sum mismatch
        (8, "g1", "AAA", "AAA @ BBB", 1, {"STL": -1.0, "PLUS_MINUS": -9.0}),      # negative
        (9, "g1", "AAA", "AAA @ BBB", 1, {"PLUS_MINUS": -9.0, "REB": None}),      # nulls break nothing
        (9, "g1", "AAA", "AAA @ BBB", 1, {"PLUS_MINUS": -9.0, "REB": None}),      # exact repeat
    ])
    got = sorted((r.PLAYER_ID, r.reason) for r in audits.box_score_quarantine(rows, teams).collect())
    assert got == [(2, "bad_matchup"), (3, "unknown_team"), (4, "unknown_team"),
                   (5, "partial"), (6, "made_over_attempts"), (7, "sum_mismatch"), (8, "negative")]


def test_revisions_and_latency(spark):
    rows = box(spark, [
        (1, "g1", "AAA", "AAA @ BBB", 1, {"PTS": None}),
        (1, "g1", "AAA", "AAA @ BBB", 5, {}),
        (1, "g1", "AAA", "AAA @ BBB", 5, {}),
        (2, "g1", "AAA", "AAA @ BBB", 3, {}),
    ])
    (r,) = audits.box_score_revisions(rows).collect()
    assert (r.PLAYER_ID, r.versions, r.changed) == (1, 2, ["PTS"])
    (lat,) = audits.feed_latency(rows).collect()
    assert lat.rows == 4 and lat.late_rows == 0 and lat.max_delay_hours == 29.0
    late = rows.withColumn("ingested_at", F.lit(dt.datetime(2025, 1, 4, 1)))
    assert audits.feed_latency(late).first().late_rows == 4
