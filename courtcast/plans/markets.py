"""Stages over the archived odds pages: lines, fixtures, history and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast import schemas
from courtcast.functions import scalars as S
from courtcast.functions import text as X
from courtcast.operators.dedup import latest_version
from courtcast.operators.joins import fixed_dimension
from courtcast.session import session_time_zone
from courtcast.sources import pages as P
from courtcast.sources.stored import read_stored, write_partitions

LINE_COLUMNS = ["STAT", "PLAYER", "LINE", "OVER", "UNDER"]

LINE_HISTORY_SCHEMA = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("STAT", T.StringType()),
    T.StructField("PLAYER", T.StringType()),
    T.StructField("LINE", T.DoubleType()),
    T.StructField("OVER", T.IntegerType()),
    T.StructField("UNDER", T.IntegerType()),
    T.StructField("AWAY", T.StringType()),
    T.StructField("HOME", T.StringType()),
    T.StructField("GAME_DATE", T.DateType()),
])


def with_page_keys(pages: DataFrame) -> DataFrame:
    """Add the url's ``subcategory`` (still percent-encoded) and ``page`` number."""
    return pages.withColumn("subcategory", X.url_param(F.col("url"), "subcategory")).withColumn(
        "page", X.url_param(F.col("url"), "page").try_cast("int"))


FETCH = ["crawl_id", "url", "fetched_at"]


def of_latest_fetches(parsed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Rows parsed from the last of ``fetches`` of each url and crawl.

    ``parsed`` has the columns of FETCH but no longer the page itself, so only narrow rows
    move. The join is an inner one, each fetch being listed once: the optimizer would move a
    semi join below the parsing, to where the rows still hold their page.
    """
    latest = fetches.groupBy("crawl_id", "url").agg(F.max("fetched_at").alias("fetched_at"))
    return parsed.join(latest, FETCH).select(*parsed.columns)


def latest_crawl(pages: DataFrame) -> DataFrame:
    """Rows of the greatest crawl_id among ``pages`` (a scalar subquery, run once)."""
    return pages.where(F.col("crawl_id") == pages.select(F.max("crawl_id")).scalar())


def crawl_as_of(pages_all: DataFrame, spark: SparkSession) -> DataFrame:
    """crawl_id -> as_of, the UTC date of the crawl's earliest fetch."""
    tz = session_time_zone(spark)
    return pages_all.groupBy("crawl_id").agg(
        S.utc_date(F.min("fetched_at"), tz).alias("as_of"))


def with_market(pages: DataFrame, markets: DataFrame) -> DataFrame:
    """Tie each page to the market whose slug equals its subcategory (inner)."""
    m = markets.select("STAT", F.col("slug").alias("subcategory"))
    return with_page_keys(pages).join(fixed_dimension(m), "subcategory")


def parsed_line_rows(pages: DataFrame, markets: DataFrame) -> DataFrame:
    """Every player row of every good market page, parsed to line and prices.

    Columns: crawl_id, fetched_at, url, page, STAT, table_no, row_no, AWAY, HOME,
    DATE_LABEL, PLAYER, LINE, OVER, UNDER.
    """
    good = pages.where(F.col("http_status") == 200)
    rows = P.page_table_rows(with_market(good, markets), keep=("crawl_id", "fetched_at", "url", "page", "STAT"))
    line, over = S.odds_parts(F.col("OVER"), "O")
    _, under = S.odds_parts(F.col("UNDER"), "U")
    parsed = rows.where(F.col("PLAYER").isNotNull()).select(
        "crawl_id", "fetched_at", "url", "page", "STAT", "table_no", "row_no",
        "AWAY", "HOME", "DATE_LABEL", "PLAYER",
        line.alias("LINE"), over.alias("OVER"), under.alias("UNDER"))
    return of_latest_fetches(parsed, good)


def last_on_page(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: the row last in (page, table, row) order."""
    return latest_version(rows, key, [F.col("page").desc_nulls_last(), F.col("table_no").desc(),
                                      F.col("row_no").desc()])


def fresh_lines(pages: DataFrame, markets: DataFrame) -> DataFrame:
    """Lines posted in the latest crawl, one per (STAT, PLAYER), with the fetch time."""
    current = latest_crawl(pages.where(F.col("http_status") == 200))
    rows = parsed_line_rows(current, markets)
    return last_on_page(rows, ["STAT", "PLAYER"])


def latest_saves(line_snapshots: DataFrame) -> DataFrame:
    """Rows of each market's latest save, exact repeats once."""
    latest = line_snapshots.groupBy("STAT").agg(F.max("saved_at").alias("saved_at"))
    return line_snapshots.join(latest, ["STAT", "saved_at"]).select(
        *LINE_COLUMNS, "saved_at").distinct()


def combine_with_fallback(fresh: DataFrame, markets: DataFrame, line_snapshots: DataFrame) -> DataFrame:
    """Fresh lines, plus the latest stored save of every market with no fresh rows."""
    fresh = fresh.select(*LINE_COLUMNS).withColumn("IS_STALE", F.lit(False))
    stored = latest_saves(line_snapshots).join(
        fixed_dimension(markets.select("STAT")), "STAT", "left_semi")
    posted = fresh.select("STAT").distinct()
    stale = stored.join(posted, "STAT", "left_anti")
    stale = latest_version(stale, ["STAT", "PLAYER"],
                           [F.col("LINE").asc_nulls_last(), F.col("OVER").asc_nulls_last(),
                            F.col("UNDER").asc_nulls_last()])
    return fresh.unionByName(stale.select(*LINE_COLUMNS).withColumn("IS_STALE", F.lit(True)))


def build_lines_with_fallback(pages: DataFrame, markets: DataFrame,
                              line_snapshots: DataFrame) -> DataFrame:
    """Current lines per market and player.

    A market with rows in the latest crawl uses them; a market without takes its
    latest stored save whole, flagged ``IS_STALE``. Markets are never mixed.
    """
    return combine_with_fallback(fresh_lines(pages, markets), markets, line_snapshots)


def spread_markets(lines: DataFrame, markets=schemas.MARKETS) -> DataFrame:
    """One wide row per player: <m>_LINE, <m>_OVER, <m>_UNDER for each market."""
    aggs = []
    for m in markets:
        hit = F.col("STAT") == m
        aggs += [F.max(F.when(hit, F.col("LINE"))).alias(f"{m}_LINE"),
                 F.max(F.when(hit, F.col("OVER"))).alias(f"{m}_OVER"),
                 F.max(F.when(hit, F.col("UNDER"))).alias(f"{m}_UNDER")]
    return lines.groupBy("PLAYER").agg(*aggs)


def build_prop_lines(lines_with_fallback: DataFrame) -> DataFrame:
    """One wide row per player text across the eleven markets."""
    return spread_markets(lines_with_fallback)


def points_blocks(pages: DataFrame, subcategory: str = "points") -> DataFrame:
    """Game blocks of status-200 pages of one market, later fetch of a url per crawl."""
    pts = with_page_keys(pages).where(
        (F.col("http_status") == 200) & (F.col("subcategory") == subcategory))
    return of_latest_fetches(P.page_blocks(pts, (*FETCH, "page")), pts)


def matchups_from_blocks(blocks: DataFrame, as_of) -> DataFrame:
    """Both sides of each listed game; a team listed twice keeps its last block."""
    dated = blocks.withColumn("GAME_DATE", S.resolve_game_date(F.col("DATE_LABEL"), as_of))
    sides = dated.select(
        "page", "block_no", "GAME_DATE",
        F.inline(F.array(
            F.struct(F.col("AWAY").alias("TEAM_ABBREVIATION"), F.col("HOME").alias("OPPONENT")),
            F.struct(F.col("HOME").alias("TEAM_ABBREVIATION"), F.col("AWAY").alias("OPPONENT")))))
    sides = sides.where(F.col("TEAM_ABBREVIATION").isNotNull() & (F.col("TEAM_ABBREVIATION") != ""))
    last = latest_version(sides, ["TEAM_ABBREVIATION"],
                          [F.col("page").desc_nulls_last(), F.col("block_no").desc()])
    return last.select("TEAM_ABBREVIATION", "OPPONENT", "GAME_DATE")


def build_upcoming_matchups(pages: DataFrame, spark: SparkSession,
                            subcategory: str = "points") -> DataFrame:
    """Opponent and date of each team's next listed game from the latest crawl.

    Each game gives a row for both teams; a team listed more than once keeps the
    block latest in (page, position) order. Dates resolve against the UTC day of
    the crawl's earliest fetch.
    """
    tz = session_time_zone(spark)
    pts = with_page_keys(pages).where(
        (F.col("http_status") == 200) & (F.col("subcategory") == subcategory))
    crawl_id = pts.select(F.max("crawl_id")).scalar()
    as_of = pages.where(F.col("crawl_id") == crawl_id).select(
        S.utc_date(F.min("fetched_at"), tz)).scalar()
    blocks = points_blocks(pages.where(F.col("crawl_id") == crawl_id), subcategory)
    return matchups_from_blocks(blocks, as_of)


def build_line_history(pages: DataFrame, markets: DataFrame, spark: SparkSession) -> DataFrame:
    """Every posted line of every crawl with its game, one row per (crawl, market, player)."""
    rows = parsed_line_rows(pages, markets)
    last = last_on_page(rows, ["crawl_id", "STAT", "PLAYER"])
    as_of = crawl_as_of(pages, spark)
    out = last.join(as_of, "crawl_id", "left").withColumn(
        "GAME_DATE", S.resolve_game_date(F.col("DATE_LABEL"), F.col("as_of")))
    return out.select("crawl_id", "fetched_at", "STAT", "PLAYER", "LINE", "OVER", "UNDER",
                      "AWAY", "HOME", "GAME_DATE")


def build_line_movement(line_history: DataFrame) -> DataFrame:
    """How each player's line for one game moved across crawl rounds."""
    g = line_history.groupBy("STAT", "PLAYER", "GAME_DATE", "AWAY", "HOME").agg(
        F.min("crawl_id").alias("first_crawl_id"),
        F.max("crawl_id").alias("last_crawl_id"),
        F.count(F.lit(1)).alias("n_crawls"),
        F.min_by("LINE", "crawl_id").alias("first_line"),
        F.max_by("LINE", "crawl_id").alias("last_line"),
    )
    return g.withColumn("change", F.col("last_line") - F.col("first_line"))


def build_line_implied_probability(lines: DataFrame) -> DataFrame:
    """Implied probabilities of each line's over and under prices, and the book's hold."""
    p_over = S.implied_probability(F.col("OVER"))
    p_under = S.implied_probability(F.col("UNDER"))
    out = lines.select("STAT", "PLAYER", "LINE", p_over.alias("p_over"), p_under.alias("p_under"))
    total = F.col("p_over") + F.col("p_under")
    return out.withColumn("hold", total - 1).withColumn(
        "fair_over", F.when(total != 0, F.col("p_over") / total))


def build_page_markets(pages: DataFrame, markets: DataFrame) -> DataFrame:
    """Each market's latest crawl, fetch time, page count and whether it posted rows."""
    ok = with_market(pages.where(F.col("http_status") == 200), markets)
    n_rows = F.aggregate(P.tables_expr(F.col("html")), F.lit(0), lambda a, t: a + F.size(t["rows"]))
    by_url = ok.select("STAT", *FETCH, n_rows.alias("n_rows")).groupBy("STAT", "crawl_id", "url").agg(
        F.max_by("n_rows", "fetched_at").alias("n_rows"), F.max("fetched_at").alias("fetched_at"))
    by_crawl = by_url.groupBy("STAT", "crawl_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("pages"),
        (F.max("n_rows") > 0).alias("posted"))
    latest = by_crawl.groupBy("STAT").agg(
        F.max_by(F.struct("crawl_id", "fetched_at", "pages", "posted"), "crawl_id").alias("latest"))
    return markets.select("STAT", "slug").join(latest, "STAT", "left").select(
        "STAT", "slug", "latest.crawl_id", "latest.fetched_at",
        F.coalesce("latest.pages", F.lit(0)).cast("long").alias("pages"), "latest.posted")


def build_odds_page_audit(pages: DataFrame, markets: DataFrame) -> DataFrame:
    """Per fetch: market, page number, and counts of games, tables, rows and bad cells."""
    m = markets.select("STAT", F.col("slug").alias("subcategory"))
    keyed = with_page_keys(pages).join(fixed_dimension(m), "subcategory", "left")
    counted = P.page_counts(keyed)
    return counted.select("url", "fetched_at", "crawl_id", "http_status", "STAT", "page",
                          "n_games", "n_tables", "n_rows", "n_bad_over", "n_bad_under")


# Reference SQL (DuckDB). It reads player rows as plain <tr> elements in page
# order and assumes the PLAYER | OVER | UNDER column order, so it shares no
# parsing logic with the Spark job.

_CELL_TEXT = ("trim(regexp_replace(replace(replace(replace(replace(replace("
              "regexp_replace({c}, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '&#39;', ''''), "
              "'&quot;', '\"'), '&amp;', '&'), chr(160), ' '), '\\s+', ' ', 'g'))")
_ODDS_TEXT = "trim(replace(replace({c}, '−', '-'), chr(160), ' '))"
_ODDS_RE = "'^{side}\\s*(\\d+(?:\\.\\d+)?)\\s*([+-]\\d+)$'"

# Every player row of every status-200 market page (later fetch of a url per crawl).
PAGE_LINE_ROWS_CTE = """good_pages AS (
  SELECT crawl_id, url, fetched_at, html FROM odds_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY crawl_id, url ORDER BY fetched_at DESC) = 1
), market_pages AS (
  SELECT g.crawl_id, g.fetched_at, m.STAT,
         TRY_CAST(regexp_extract(g.url, '[?&]page=([^&#]*)', 1) AS INTEGER) AS page,
         regexp_extract_all(g.html, '(?s)<tr>(.*?)</tr>', 1) AS trs
  FROM good_pages g JOIN markets m ON m.slug = regexp_extract(g.url, '[?&]subcategory=([^&#]*)', 1)
), page_rows AS (
  SELECT crawl_id, fetched_at, STAT, page, unnest(trs) AS tr,
         unnest(generate_series(1, len(trs))) AS pos
  FROM market_pages
), cell_rows AS (
  SELECT crawl_id, fetched_at, STAT, page, pos,
         regexp_extract_all(tr, '(?s)<t[hd][^>]*>(.*?)</t[hd]>', 1) AS cells
  FROM page_rows WHERE tr NOT LIKE '%<th>PLAYER</th>%'
), line_rows AS (
  SELECT crawl_id, fetched_at, STAT, page, pos, """ + _CELL_TEXT.format(c="cells[1]") + """ AS PLAYER,
         """ + _ODDS_TEXT.format(c=_CELL_TEXT.format(c="cells[2]")) + """ AS o_txt,
         """ + _ODDS_TEXT.format(c=_CELL_TEXT.format(c="cells[3]")) + """ AS u_txt
  FROM cell_rows
), parsed_lines AS (
  SELECT crawl_id, fetched_at, STAT, page, pos, PLAYER,
         CASE WHEN regexp_matches(o_txt, """ + _ODDS_RE.format(side="O") + """)
              THEN CAST(regexp_extract(o_txt, """ + _ODDS_RE.format(side="O") + """, 1) AS DOUBLE) END AS LINE,
         CASE WHEN regexp_matches(o_txt, """ + _ODDS_RE.format(side="O") + """)
              THEN CAST(regexp_extract(o_txt, """ + _ODDS_RE.format(side="O") + """, 2) AS INTEGER) END AS OVER,
         CASE WHEN regexp_matches(u_txt, """ + _ODDS_RE.format(side="U") + """)
              THEN CAST(regexp_extract(u_txt, """ + _ODDS_RE.format(side="U") + """, 2) AS INTEGER) END AS UNDER
  FROM line_rows
)"""

# Current lines with whole-market fallback to the latest stored save.
LINES_WITH_FALLBACK_CTE = PAGE_LINE_ROWS_CTE + """, fresh AS (
  SELECT STAT, PLAYER, LINE, OVER, UNDER, false AS IS_STALE FROM parsed_lines
  WHERE crawl_id = (SELECT max(crawl_id) FROM odds_pages WHERE http_status = 200)
  QUALIFY row_number() OVER (PARTITION BY STAT, PLAYER ORDER BY page DESC NULLS LAST, pos DESC) = 1
), stale AS (
  SELECT STAT, PLAYER, LINE, OVER, UNDER, true AS IS_STALE FROM (
    SELECT DISTINCT s.STAT, s.PLAYER, s.LINE, s.OVER, s.UNDER FROM line_snapshots s
    WHERE s.saved_at = (SELECT max(saved_at) FROM line_snapshots x WHERE x.STAT = s.STAT)
      AND s.STAT IN (SELECT STAT FROM markets)
      AND s.STAT NOT IN (SELECT STAT FROM fresh))
  QUALIFY row_number() OVER (PARTITION BY STAT, PLAYER
                             ORDER BY LINE NULLS LAST, OVER NULLS LAST, UNDER NULLS LAST) = 1
), lines_with_fallback AS (
  SELECT * FROM fresh UNION ALL SELECT * FROM stale
)"""

LINES_WITH_FALLBACK_SQL = f"WITH {LINES_WITH_FALLBACK_CTE} SELECT * FROM lines_with_fallback"

PROP_LINES_CTE = LINES_WITH_FALLBACK_CTE + ", prop_lines AS (SELECT PLAYER, " + ", ".join(
    f"max(CASE WHEN STAT = '{m}' THEN {f} END) AS {m}_{f}"
    for m in schemas.MARKETS for f in ("LINE", "OVER", "UNDER")) + " FROM lines_with_fallback GROUP BY PLAYER)"

PROP_LINES_SQL = f"WITH {PROP_LINES_CTE} SELECT * FROM prop_lines"

# Each team's last listed game on the latest crawl's points pages.
UPCOMING_MATCHUPS_CTE = """points_pages AS (
  SELECT * FROM odds_pages
  WHERE http_status = 200 AND regexp_extract(url, '[?&]subcategory=([^&#]*)', 1) = 'points'
), points_crawl AS (
  SELECT max(crawl_id) AS c FROM points_pages
), crawl_day AS (
  SELECT CAST(timezone('UTC', min(fetched_at)) AS DATE) AS as_of FROM odds_pages
  WHERE crawl_id = (SELECT c FROM points_crawl)
), points_fetches AS (
  SELECT TRY_CAST(regexp_extract(url, '[?&]page=([^&#]*)', 1) AS INTEGER) AS page,
         regexp_extract_all(html, '(?s)<div class="sportsbook-event-accordion__title-wrapper">(.*?)</div>', 1) AS t,
         regexp_extract_all(html, '(?s)<span class="sportsbook-event-accordion__date">(.*?)</span>', 1) AS d
  FROM points_pages WHERE crawl_id = (SELECT c FROM points_crawl)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1
), game_blocks AS (
  SELECT page, i, t[i] AS title, upper(trim(d[i])) AS label FROM (
    SELECT page, t, d, unnest(generate_series(1, least(len(t), len(d)))) AS i FROM points_fetches)
), block_teams AS (
  SELECT page, i, label,
         regexp_extract(regexp_extract_all(title, 'src="([^"]*)"', 1)[1], '([^/]*)\\.png', 1) AS away,
         regexp_extract(regexp_extract_all(title, 'src="([^"]*)"', 1)[2], '([^/]*)\\.png', 1) AS home,
         regexp_extract(label, '(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)[A-Z]*\\.?\\s+(\\d{1,2})', 1) AS mon,
         regexp_extract(label, '(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)[A-Z]*\\.?\\s+(\\d{1,2})', 2) AS dd
  FROM game_blocks
), block_dates AS (
  SELECT page, i, away, home,
         CASE WHEN label LIKE 'TODAY%' THEN (SELECT as_of FROM crawl_day)
              WHEN label LIKE 'TOMORROW%' THEN (SELECT as_of FROM crawl_day) + 1
              WHEN mon <> '' THEN (
                SELECT CASE WHEN date_diff('day', x, as_of) > 180 THEN CAST(x + INTERVAL 1 YEAR AS DATE) ELSE x END
                FROM (SELECT TRY_CAST(printf('%04d-%02d-%02d', year(as_of),
                                             (strpos('JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC', mon) + 2) // 3,
                                             TRY_CAST(dd AS INTEGER)) AS DATE) AS x, as_of FROM crawl_day))
         END AS GAME_DATE
  FROM block_teams
), upcoming_matchups AS (
  SELECT TEAM_ABBREVIATION, OPPONENT, GAME_DATE FROM (
    SELECT page, i, away AS TEAM_ABBREVIATION, home AS OPPONENT, GAME_DATE FROM block_dates
    UNION ALL
    SELECT page, i, home, away, GAME_DATE FROM block_dates)
  WHERE TEAM_ABBREVIATION IS NOT NULL AND TEAM_ABBREVIATION <> ''
  QUALIFY row_number() OVER (PARTITION BY TEAM_ABBREVIATION ORDER BY page DESC NULLS LAST, i DESC) = 1
)"""

UPCOMING_MATCHUPS_SQL = f"WITH {UPCOMING_MATCHUPS_CTE} SELECT * FROM upcoming_matchups"

LINE_IMPLIED_PROBABILITY_SQL = f"""WITH {LINES_WITH_FALLBACK_CTE}, p AS (
  SELECT STAT, PLAYER, LINE,
         CASE WHEN OVER >= 100 THEN 100.0 / (OVER + 100) WHEN OVER <= -100 THEN -OVER / (100.0 - OVER) END AS p_over,
         CASE WHEN UNDER >= 100 THEN 100.0 / (UNDER + 100) WHEN UNDER <= -100 THEN -UNDER / (100.0 - UNDER) END AS p_under
  FROM lines_with_fallback)
SELECT STAT, PLAYER, LINE, p_over, p_under, p_over + p_under - 1 AS hold,
       p_over / (p_over + p_under) AS fair_over FROM p"""

MARKET_SNAPSHOT_WRITE_SQL = f"""WITH {PAGE_LINE_ROWS_CTE}, cur AS (
  SELECT * FROM parsed_lines WHERE crawl_id = (SELECT max(crawl_id) FROM odds_pages WHERE http_status = 200)
), fresh AS (
  SELECT STAT, PLAYER, LINE, OVER, UNDER FROM cur
  QUALIFY row_number() OVER (PARTITION BY STAT, PLAYER ORDER BY page DESC NULLS LAST, pos DESC) = 1
), stamps AS (SELECT STAT, max(fetched_at) AS saved_at FROM market_pages
              WHERE crawl_id = (SELECT max(crawl_id) FROM odds_pages WHERE http_status = 200) GROUP BY STAT)
SELECT f.STAT, f.PLAYER, f.LINE, f.OVER, f.UNDER, s.saved_at FROM fresh f JOIN stamps s USING (STAT)
UNION ALL
SELECT DISTINCT l.STAT, l.PLAYER, l.LINE, l.OVER, l.UNDER, l.saved_at FROM line_snapshots l
WHERE l.saved_at = (SELECT max(saved_at) FROM line_snapshots x WHERE x.STAT = l.STAT)
  AND l.STAT IN (SELECT STAT FROM markets) AND l.STAT NOT IN (SELECT STAT FROM fresh)"""

# Player rows with their game block: the page is cut at each title wrapper, and a
# row belongs to the block whose wrapper precedes it.
LINE_HISTORY_CTE = """hist_pages AS (
  SELECT crawl_id, url, fetched_at, html FROM odds_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY crawl_id, url ORDER BY fetched_at DESC) = 1
), hist_market_pages AS (
  SELECT h.crawl_id, h.fetched_at, m.STAT,
         TRY_CAST(regexp_extract(h.url, '[?&]page=([^&#]*)', 1) AS INTEGER) AS page,
         string_split_regex(h.html, '<div class="sportsbook-event-accordion__title-wrapper">') AS pieces,
         regexp_extract_all(h.html, '(?s)<div class="sportsbook-event-accordion__title-wrapper">(.*?)</div>', 1) AS t,
         regexp_extract_all(h.html, '(?s)<span class="sportsbook-event-accordion__date">(.*?)</span>', 1) AS d
  FROM hist_pages h JOIN markets m ON m.slug = regexp_extract(h.url, '[?&]subcategory=([^&#]*)', 1)
), hist_blocks AS (
  SELECT crawl_id, fetched_at, STAT, page, CAST(k - 1 AS INTEGER) AS block_no,
         regexp_extract_all(pieces[k], '(?s)<tr>(.*?)</tr>', 1) AS trs,
         CASE WHEN k - 1 <= least(len(t), len(d)) THEN t[k - 1] END AS title,
         CASE WHEN k - 1 <= least(len(t), len(d)) THEN d[k - 1] END AS label
  FROM (SELECT *, unnest(generate_series(2, len(pieces))) AS k FROM hist_market_pages WHERE len(pieces) >= 2)
), hist_rows AS (
  SELECT crawl_id, fetched_at, STAT, page, block_no, title, label, j,
         regexp_extract_all(trs[j], '(?s)<t[hd][^>]*>(.*?)</t[hd]>', 1) AS cells
  FROM (SELECT *, unnest(generate_series(1, len(trs))) AS j FROM hist_blocks WHERE len(trs) >= 1)
  WHERE trs[j] NOT LIKE '%<th>PLAYER</th>%'
), hist_text AS (
  SELECT crawl_id, fetched_at, STAT, page, block_no, j, upper(trim(label)) AS label,
         nullif(regexp_extract(regexp_extract_all(title, 'src="([^"]*)"', 1)[1], '([^/]*)\\.png', 1), '') AS AWAY,
         nullif(regexp_extract(regexp_extract_all(title, 'src="([^"]*)"', 1)[2], '([^/]*)\\.png', 1), '') AS HOME,
         """ + _CELL_TEXT.format(c="cells[1]") + """ AS PLAYER,
         """ + _ODDS_TEXT.format(c=_CELL_TEXT.format(c="cells[2]")) + """ AS o_txt,
         """ + _ODDS_TEXT.format(c=_CELL_TEXT.format(c="cells[3]")) + """ AS u_txt
  FROM hist_rows
), hist_last AS (
  SELECT * FROM hist_text
  QUALIFY row_number() OVER (PARTITION BY crawl_id, STAT, PLAYER ORDER BY page DESC NULLS LAST, block_no DESC, j DESC) = 1
), crawl_days AS (
  SELECT crawl_id, CAST(timezone('UTC', min(fetched_at)) AS DATE) AS as_of FROM odds_pages GROUP BY crawl_id
), line_history AS (
  SELECT h.crawl_id, h.fetched_at, h.STAT, h.PLAYER,
         CASE WHEN regexp_matches(o_txt, """ + _ODDS_RE.format(side="O") + """)
              THEN CAST(regexp_extract(o_txt, """ + _ODDS_RE.format(side="O") + """, 1) AS DOUBLE) END AS LINE,
         CASE WHEN regexp_matches(o_txt, """ + _ODDS_RE.format(side="O") + """)
              THEN CAST(regexp_extract(o_txt, """ + _ODDS_RE.format(side="O") + """, 2) AS INTEGER) END AS OVER,
         CASE WHEN regexp_matches(u_txt, """ + _ODDS_RE.format(side="U") + """)
              THEN CAST(regexp_extract(u_txt, """ + _ODDS_RE.format(side="U") + """, 2) AS INTEGER) END AS UNDER,
         AWAY, HOME,
         CASE WHEN label LIKE 'TODAY%' THEN c.as_of
              WHEN label LIKE 'TOMORROW%' THEN c.as_of + 1
              ELSE (SELECT CASE WHEN date_diff('day', x, c.as_of) > 180 THEN CAST(x + INTERVAL 1 YEAR AS DATE) ELSE x END
                    FROM (SELECT TRY_CAST(printf('%04d-%02d-%02d', year(c.as_of),
                           (strpos('JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC',
                              regexp_extract(label, '(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)[A-Z]*\\.?\\s+(\\d{1,2})', 1)) + 2) // 3,
                           TRY_CAST(regexp_extract(label, '(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)[A-Z]*\\.?\\s+(\\d{1,2})', 2) AS INTEGER)) AS DATE) AS x))
         END AS GAME_DATE
  FROM hist_last h JOIN crawl_days c USING (crawl_id)
)"""

LINE_HISTORY_SQL = f"WITH {LINE_HISTORY_CTE} SELECT * FROM line_history"

LINE_MOVEMENT_SQL = f"""WITH {LINE_HISTORY_CTE}
SELECT STAT, PLAYER, GAME_DATE, AWAY, HOME, min(crawl_id) AS first_crawl_id, max(crawl_id) AS last_crawl_id,
       count(*) AS n_crawls, arg_min_null(LINE, crawl_id) AS first_line, arg_max_null(LINE, crawl_id) AS last_line,
       arg_max_null(LINE, crawl_id) - arg_min_null(LINE, crawl_id) AS change
FROM line_history GROUP BY STAT, PLAYER, GAME_DATE, AWAY, HOME"""

_BODY_ROWS = ("(len(regexp_extract_all(html, '<tr[ >]', 0)) - len(regexp_extract_all(html, '<table[ >]', 0)))")

PAGE_MARKETS_SQL = f"""WITH ok AS (
  SELECT p.*, m.STAT FROM odds_pages p
  JOIN markets m ON m.slug = regexp_extract(p.url, '[?&]subcategory=([^&#]*)', 1)
  WHERE p.http_status = 200
), latest AS (SELECT STAT, max(crawl_id) AS crawl_id FROM ok GROUP BY STAT
), cur AS (SELECT ok.* FROM ok JOIN latest USING (STAT, crawl_id)
), agg AS (SELECT STAT, crawl_id, max(fetched_at) AS fetched_at, count(DISTINCT url) AS pages
           FROM cur GROUP BY STAT, crawl_id
), later AS (SELECT * FROM cur QUALIFY row_number() OVER (PARTITION BY STAT, url ORDER BY fetched_at DESC) = 1
), posted AS (SELECT STAT, bool_or({_BODY_ROWS} > 0) AS posted FROM later GROUP BY STAT)
SELECT m.STAT, m.slug, a.crawl_id, a.fetched_at, coalesce(a.pages, 0) AS pages,
       p.posted
FROM markets m LEFT JOIN agg a USING (STAT) LEFT JOIN posted p USING (STAT)"""

ODDS_PAGE_AUDIT_SQL = """WITH pages AS (
  SELECT p.url, p.fetched_at, p.crawl_id, p.http_status, m.STAT,
         TRY_CAST(regexp_extract(p.url, '[?&]page=([^&#]*)', 1) AS INTEGER) AS page, p.html
  FROM odds_pages p LEFT JOIN markets m ON m.slug = regexp_extract(p.url, '[?&]subcategory=([^&#]*)', 1)
), body AS (
  SELECT url, fetched_at, unnest(regexp_extract_all(html, '(?s)<tr>(.*?)</tr>', 1)) AS tr FROM pages
), cells AS (
  SELECT url, fetched_at, regexp_extract_all(tr, '(?s)<t[hd][^>]*>(.*?)</t[hd]>', 1) AS c FROM body
  WHERE tr NOT LIKE '%<th>PLAYER</th>%'
), bad AS (
  SELECT url, fetched_at,
         count_if(NOT coalesce(regexp_matches(""" + _ODDS_TEXT.format(c=_CELL_TEXT.format(c="c[2]")) + """,
                                              """ + _ODDS_RE.format(side="O") + """), false)) AS n_bad_over,
         count_if(NOT coalesce(regexp_matches(""" + _ODDS_TEXT.format(c=_CELL_TEXT.format(c="c[3]")) + """,
                                              """ + _ODDS_RE.format(side="U") + """), false)) AS n_bad_under
  FROM cells GROUP BY url, fetched_at
)
SELECT p.url, p.fetched_at, p.crawl_id, p.http_status, p.STAT, p.page,
       CAST(len(regexp_extract_all(p.html, 'class="sportsbook-event-accordion__title-wrapper"', 0)) AS INTEGER) AS n_games,
       CAST(len(regexp_extract_all(p.html, '<table[ >]', 0)) AS INTEGER) AS n_tables,
       CAST(""" + _BODY_ROWS.replace("html", "p.html") + """ AS INTEGER) AS n_rows,
       CAST(coalesce(b.n_bad_over, 0) AS INTEGER) AS n_bad_over,
       CAST(coalesce(b.n_bad_under, 0) AS INTEGER) AS n_bad_under
FROM pages p LEFT JOIN bad b ON b.url = p.url AND b.fetched_at = p.fetched_at"""


CRAWLS = T.StructType([T.StructField("crawl_id", T.LongType()), T.StructField("fetches", T.LongType())])


def append_line_history(spark: SparkSession, pages: DataFrame, markets: DataFrame, root: str) -> DataFrame:
    """Bring the stored history up to date with ``pages``, then read the whole history.

    A crawl's lines are stored with the number of fetches that it had then. A crawl with
    another number now, because it is new or pages of it came later, is read again; the
    others are left untouched. Reading takes the lines stored with each crawl's last number.
    """
    lines, crawls = f"{root}/lines", f"{root}/crawls"
    counted = pages.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("fetches"))
    changed = counted.join(read_stored(spark, crawls, CRAWLS), ["crawl_id", "fetches"], "left_anti").collect()
    if changed:  # one row a crawl
        again = spark.createDataFrame(changed, CRAWLS)
        read = pages.where(F.col("crawl_id").isin([r.crawl_id for r in changed]))
        write_partitions(build_line_history(read, markets, spark).join(again, "crawl_id"),
                         lines, "crawl_id", "fetches")
        write_partitions(again, crawls, "crawl_id")
    stored = read_stored(spark, lines, T.StructType([*LINE_HISTORY_SCHEMA.fields, CRAWLS["fetches"]]))
    return stored.join(read_stored(spark, crawls, CRAWLS), ["crawl_id", "fetches"], "left_semi").select(
        *LINE_HISTORY_SCHEMA.fieldNames())
