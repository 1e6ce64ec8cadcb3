"""Scalar column functions on small built rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtcast.functions import scalars as S
from courtcast.functions import text as X


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {typ}")


def test_opponent_from_matchup(spark):
    df = one_col(spark, ["T0 vs. T1", "T0 @ T2", "T0", "T0  @ T1", "T0 @  T1", None])
    got = [r[0] for r in df.select(S.opponent_from_matchup(F.col("c"))).collect()]
    assert got == ["T1", "T2", None, "T1", " T1", None]


def test_odds_cells(spark):
    cells = ["O 24.5 -115", "O0.5+150", "O 6.5−120", "O 24.5", "O 2.5 EVEN", None,
             "<span>O</span>&nbsp;12.5 <span>+110</span>", "U 24.5 +105"]
    df = one_col(spark, cells).select(X.cell_text(F.col("c")).alias("c"))
    line, over = S.odds_parts(F.col("c"), "O")
    _, under = S.odds_parts(F.col("c"), "U")
    got = [tuple(r) for r in df.select(line, over, under).collect()]
    assert got == [(24.5, -115, None), (0.5, 150, None), (6.5, -120, None), (None, None, None),
                   (None, None, None), (None, None, None), (12.5, 110, None), (None, None, 105)]


def test_team_from_logo(spark):
    df = one_col(spark, ["https://x.example/a/T1.png?v=2", "/logos/CDR.png", None])
    assert [r[0] for r in df.select(S.team_from_logo(F.col("c"))).collect()] == ["T1", "CDR", None]


@pytest.mark.parametrize("as_of,label,expected", [
    ("2024-01-31", "Today 7:30PM", dt.date(2024, 1, 31)),
    ("2024-01-31", "Tomorrow 8:00PM", dt.date(2024, 2, 1)),
    ("2024-01-31", "FRI FEB 2nd 7:00PM", dt.date(2024, 2, 2)),
    ("2024-01-31", "FEB 30", None),
    ("2024-01-31", "garbage", None),
    ("2023-12-30", "TUE JAN 2nd 7:00PM", dt.date(2024, 1, 2)),
    ("2025-02-28", "SUN MAR 2nd 8:30PM", dt.date(2025, 3, 2)),
])
def test_resolve_game_date(spark, as_of, label, expected):
    df = one_col(spark, [label])
    got = df.select(S.resolve_game_date(F.col("c"), F.lit(as_of).cast("date"))).first()[0]
    assert got == expected


def test_relative_edge_and_side(spark):
    rows = [(25.0, 20.0), (1.0, 2.0), (2.0, 2.0), (1.0, 0.0), (1.0, None), (None, 3.0)]
    df = spark.createDataFrame(rows, "p double, l double")
    out = df.select(S.relative_edge(F.col("p"), F.col("l")).alias("d")).select(
        "d", S.edge_side(F.col("d")).alias("s")).collect()
    assert [(r.d, r.s) for r in out] == [(0.25, "OVER"), (-0.5, "UNDER"), (0.0, "UNDER"),
                                         (None, None), (None, None), (None, None)]


def test_implied_probability(spark):
    df = spark.createDataFrame([(-115, 105), (None, 50), (100, -100)], "o int, u int")
    r = df.select(S.implied_probability(F.col("o")).alias("po"),
                  S.implied_probability(F.col("u")).alias("pu")).collect()
    assert r[0].po == pytest.approx(0.534884, abs=1e-6) and r[0].pu == pytest.approx(0.487805, abs=1e-6)
    assert r[0].po + r[0].pu - 1 == pytest.approx(0.022689, abs=1e-6)
    assert r[1].po is None and r[1].pu is None
    assert r[2].po == pytest.approx(0.5) and r[2].pu == pytest.approx(0.5)


def test_cell_text(spark):
    # Made-up cell contents for the test.
    df = one_col(spark, ["<a href='/p'>D&#39;Angelo&nbsp; Smith&amp;Co </a>", "  a   b  "])
    assert [r[0] for r in df.select(X.cell_text(F.col("c"))).collect()] == ["D'Angelo Smith&Co", "a b"]


def test_url_param(spark):
    df = one_col(spark, ["https://h/x?category=p&subcategory=points-%2b-assists&page=2", "https://h/x"])
    got = [tuple(r) for r in df.select(X.url_param(F.col("c"), "subcategory"),
                                       X.url_param(F.col("c"), "page")).collect()]
    assert got == [("points-%2b-assists", "2"), (None, None)]


def test_format_game_date(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 2),), (None,)], "d date")
    assert [r[0] for r in df.select(S.format_game_date(F.col("d"))).collect()] == ["2025-03-02", None]


def test_character_references(spark):
    from courtcast.functions import text as X
    # Made-up cell texts.
    rows = [("Jos&#233; &eacute;&#xE9; &#39;x&apos;", "José éé 'x'"), ("&amp;lt; &lt;", "&lt; <"), ("&nosuch; & b", "&nosuch; & b"),
            (None, None), ("", "")]
    df = spark.createDataFrame(rows, "raw string, want string")
    assert [r[0] for r in df.select(X.decode_entities(F.col("raw"))).collect()] == [want for _, want in rows]
