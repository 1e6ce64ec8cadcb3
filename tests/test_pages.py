"""Page parsing and line extraction on small pages built by the test."""

import datetime as dt

from pyspark.sql import functions as F

from courtcast.plans import backfill, markets
from courtcast.sources import pages as P

# Made-up sportsbook markup for the test: two game blocks, the second without a
# table, an entity in a name, a Unicode minus, an unreadable price and a player
# listed twice.
PAGE = (
    '<html><body><h1>Points</h1>'
    '<div class="sportsbook-event-accordion__wrapper">'
    '<div class="sportsbook-event-accordion__title-wrapper"><a href="/e/1">'
    '<img src="https://img.example/logos/AAA.png?v=3"><span>A</span>'
    '<img src="https://img.example/logos/BBB.png?v=3"><span>B</span></a></div>'
    '<span class="sportsbook-event-accordion__date">Today 7:30PM</span>'
    '<table class="sportsbook-table"><thead><tr><th>PLAYER</th><th>OVER</th><th>UNDER</th></tr></thead>'
    '<tbody>'
    '<tr><th><a href="/p/1">Jo&#39;el  Doe </a></th><td><span>O</span>&nbsp;24.5 <span>−115</span></td>'
    '<td><span>U</span>&nbsp;24.5 <span>+105</span></td></tr>'
    '<tr><th><a href="/p/2">Max Roe</a></th><td><span>O</span>&nbsp;3.5 <span>EVEN</span></td>'
    '<td><span>U</span>&nbsp;3.5 <span>-120</span></td></tr>'
    '<tr><th><a href="/p/2">Max Roe</a></th><td><span>O</span>&nbsp;4.5 <span>+100</span></td>'
    '<td><span>U</span>&nbsp;4.5 <span>-130</span></td></tr>'
    '</tbody></table></div>'
    '<div class="sportsbook-event-accordion__wrapper">'
    '<div class="sportsbook-event-accordion__title-wrapper"><a href="/e/2">'
    '<img src="https://img.example/logos/CCC.png?v=3"><img src="https://img.example/logos/AAA.png?v=3">'
    '</a></div><span class="sportsbook-event-accordion__date">SUN MAR 2nd 8:30PM</span>'
    '<p class="no-offers">No offers available</p></div></body></html>'
)
EMPTY = "<html><body><h1>Blocks</h1><p>No offers available</p></body></html>"
URL = "https://odds.example/l/1?category=player-props&subcategory={slug}&page={page}"


def pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "url string, crawl_id long, fetched_at timestamp, http_status int, html string")


def test_table_rows_and_blocks(spark):
    df = pages_df(spark, [(URL.format(slug="points", page=1), 1, dt.datetime(2025, 2, 28, 15), 200, PAGE),
                          (URL.format(slug="blocks", page=1), 1, dt.datetime(2025, 2, 28, 15), 200, EMPTY)])
    rows = P.page_table_rows(df).orderBy("row_no").collect()
    assert [(r.table_no, r.row_no, r.block_no, r.AWAY, r.HOME, r.DATE_LABEL) for r in rows] == [
        (1, 1, 1, "AAA", "BBB", "Today 7:30PM"), (1, 2, 1, "AAA", "BBB", "Today 7:30PM"),
        (1, 3, 1, "AAA", "BBB", "Today 7:30PM")]
    assert rows[0].PLAYER == "Jo'el Doe" and rows[0].OVER == "O 24.5 −115"
    blocks = P.html_matchups(df).orderBy("block_no").collect()
    assert [(b.block_no, b.AWAY, b.HOME, b.DATE_LABEL) for b in blocks] == [
        (1, "AAA", "BBB", "Today 7:30PM"), (2, "CCC", "AAA", "SUN MAR 2nd 8:30PM")]
    counts = {r.url: r for r in P.page_counts(df).collect()}
    c = counts[URL.format(slug="points", page=1)]
    assert (c.n_games, c.n_tables, c.n_rows, c.n_bad_over, c.n_bad_under) == (2, 1, 3, 1, 0)
    e = counts[URL.format(slug="blocks", page=1)]
    assert (e.n_games, e.n_tables, e.n_rows) == (0, 0, 0)


def test_lines_with_fallback_per_market(spark):
    mk = spark.createDataFrame([("PTS", "points", "Points"), ("BLK", "blocks", "Blocks")],
                               "STAT string, slug string, label string")
    t0 = dt.datetime(2025, 2, 28, 15)
    df = pages_df(spark, [
        (URL.format(slug="points", page=1), 2, t0, 200, PAGE),
        (URL.format(slug="blocks", page=1), 2, t0, 200, EMPTY),
        (URL.format(slug="points", page=1), 1, t0 - dt.timedelta(days=1), 200, PAGE.replace("24.5", "20.5")),
        (URL.format(slug="points", page=2), 2, t0, 503, "busy"),
    ])
    # Made-up stored saves for the test: the older PTS save must not be used.
    snap = spark.createDataFrame([
        ("PTS", "Old Guy", 1.5, -110, -110, dt.datetime(2025, 1, 1)),
        ("BLK", "Jo'el Doe", 0.5, 120, -150, dt.datetime(2025, 1, 2)),
        ("BLK", "Max Roe", 1.5, None, -120, dt.datetime(2025, 1, 2)),
        ("BLK", "Max Roe", 1.5, None, -120, dt.datetime(2025, 1, 2)),
        ("BLK", "Gone Player", 9.5, 100, -120, dt.datetime(2024, 12, 1)),
    ], "STAT string, PLAYER string, LINE double, OVER int, UNDER int, saved_at timestamp")
    out = {(r.STAT, r.PLAYER): (r.LINE, r.OVER, r.UNDER, r.IS_STALE)
           for r in markets.build_lines_with_fallback(df, mk, snap).collect()}
    assert out == {
        ("PTS", "Jo'el Doe"): (24.5, -115, 105, False),
        ("PTS", "Max Roe"): (4.5, 100, -130, False),
        ("BLK", "Jo'el Doe"): (0.5, 120, -150, True),
        ("BLK", "Max Roe"): (1.5, None, -120, True),
    }


def test_upcoming_matchups_last_block_wins(spark):
    t0 = dt.datetime(2025, 2, 28, 15)
    df = pages_df(spark, [(URL.format(slug="points", page=1), 7, t0, 200, PAGE)])
    got = {r.TEAM_ABBREVIATION: (r.OPPONENT, r.GAME_DATE)
           for r in markets.build_upcoming_matchups(df, spark).collect()}
    assert got == {"AAA": ("CCC", dt.date(2025, 3, 2)), "BBB": ("AAA", dt.date(2025, 2, 28)),
                   "CCC": ("AAA", dt.date(2025, 3, 2))}


def test_spread_markets(spark):
    lines = spark.createDataFrame([("PTS", "A", 20.5, -110, -110, False), ("REB", "A", 5.5, 100, -120, True),
                                   ("PTS", "B", 10.5, None, 100, False)],
                                  "STAT string, PLAYER string, LINE double, OVER int, UNDER int, IS_STALE boolean")
    wide = {r.PLAYER: r for r in markets.build_prop_lines(lines).collect()}
    assert wide["A"].PTS_LINE == 20.5 and wide["A"].REB_UNDER == -120 and wide["A"].AST_LINE is None
    assert wide["B"].PTS_OVER is None and wide["B"].PTS_UNDER == 100
    assert len(markets.build_prop_lines(lines).columns) == 1 + 33
    assert markets.build_prop_lines(lines).where(F.col("PLAYER") == "B").count() == 1


def test_blocks_end_at_their_own_closing_tag(spark):
    # Made-up markup: each logo in its own div, and the class name in places that are no element.
    page = ('<style>.sportsbook-event-accordion__title-wrapper {}</style>'
            '<div class="sportsbook-event-accordion__title-wrapper-old"><img src="/logos/XXX.png"></div>'
            '<div id=1 class="wide sportsbook-event-accordion__title-wrapper"><div><img src="/logos/AAA.png"></div>'
            '<DIV><img src="/logos/BBB.png?v=3"></DIV></div><img src="/logos/CCC.png">'
            '<span class="sportsbook-event-accordion__date"><span>Today</span> <b>7:30PM</b></span>')
    df = pages_df(spark, [(URL.format(slug="points", page=1), 1, dt.datetime(2025, 2, 28, 15), 200, page)])
    assert [(b.block_no, b.AWAY, b.HOME, b.DATE_LABEL) for b in P.html_matchups(df).collect()] == [
        (1, "AAA", "BBB", "Today 7:30PM")]


def test_all_named_character_references_are_decoded(spark):
    page = PAGE.replace("Jo&#39;el  Doe", "Luka Don&ccaron;i&cacute; &amp;lt; &unknown;")
    df = pages_df(spark, [(URL.format(slug="points", page=1), 1, dt.datetime(2025, 2, 28, 15), 200, page)])
    assert "Luka Don\u010di\u0107 &lt; &unknown;" in [r.PLAYER for r in P.html_table_rows(df).collect()]


def test_references_to_no_character_stay(spark):
    page = PAGE.replace("Jo&#39;el  Doe", "Jo&#55296; &#9999999; &#x41;")  # made-up: half a surrogate pair, a number too high
    df = pages_df(spark, [(URL.format(slug="points", page=1), 1, dt.datetime(2025, 2, 28, 15), 200, page)])
    assert P.html_table_rows(df).where("row_no = 1").first().PLAYER == "Jo&#55296; &#9999999; A"


def test_a_long_page_is_read_in_parts(spark):
    row = '<tr><th>Max &amp; Roe</th><td>O 3.5 -110</td><td>U 3.5 -110</td></tr>'
    page = PAGE.replace("</tbody>", row * (P.ROWS_AT_ONCE + 5) + "</tbody>")
    df = pages_df(spark, [(URL.format(slug=slug, page=1), 1, dt.datetime(2025, 2, 28, 15), 200, page) for slug in ("points", "blocks")])
    rows = P.page_table_rows(df.coalesce(1)).where("PLAYER = 'Max & Roe'")
    assert rows.groupBy("url").agg(F.count("*").alias("n"), F.max("row_no").alias("last")).select("n", "last").collect() == [
        (P.ROWS_AT_ONCE + 5, P.ROWS_AT_ONCE + 8)] * 2


def test_an_unposted_market_keeps_its_lines_over_several_rounds(spark):
    at = lambda day, hour=15: dt.datetime(2025, 2, day, hour)
    market = spark.createDataFrame([("PTS", "points", "Points"), ("BLK", "blocks", "Blocks")], "STAT string, slug string, label string")
    points, blocks = URL.format(slug="points", page=1), URL.format(slug="blocks", page=1)
    later = PAGE.replace("24.5", "26.5")
    df = pages_df(spark, [(points, 1, at(1), 200, PAGE), (blocks, 1, at(1), 200, EMPTY),
                          (points, 2, at(2), 200, EMPTY), (blocks, 2, at(2), 200, EMPTY),
                          (points, 3, at(3), 503, "busy"),  # the whole round failed
                          (points, 4, at(4), 503, "busy"), (points, 4, at(4, 16), 200, later)])
    saves = spark.createDataFrame([("PTS", "Old Line", 9.5, 100, -100, at(1, 1)), ("BLK", "Max Roe", 0.5, None, -110, at(1, 2)),
                                   ("BLK", "Max Roe", 0.5, None, -110, at(1, 2)), ("BLK", "Max Roe", 1.5, 120, -110, at(1, 1))],
                                  "STAT string, PLAYER string, LINE double, OVER int, UNDER int, saved_at timestamp")
    board = backfill.build_line_board_backfill(df, market, saves).collect()
    joel = {r.crawl_id: (r.LINE, r.saved_at, r.IS_STALE) for r in board if r.PLAYER == "Jo'el Doe"}
    assert joel == {1: (24.5, at(1), False), 2: (24.5, at(1), True), 3: (24.5, at(1), True), 4: (26.5, at(4, 16), False)}
    assert sorted((r.crawl_id, r.LINE, r.saved_at, r.IS_STALE) for r in board if r.STAT == "BLK") == [
        (k, 0.5, at(1, 2), True) for k in (1, 2, 3, 4)]
    assert not [r for r in board if r.PLAYER == "Old Line"]
