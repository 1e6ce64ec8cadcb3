"""What past refreshes had on their line board, rebuilt from the archived pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast import schemas
from courtcast.operators.joins import fixed_dimension
from courtcast.plans import markets as M
from courtcast.plans.models import persist


def stored_rounds(pages: DataFrame, markets: DataFrame) -> DataFrame:
    """The lines that each crawl round posted, stored once for later rounds to fall back on.

    ``saved_at`` is the last fetch among the market's good pages of the round.
    """
    good = pages.where(F.col("http_status") == 200)
    stamps = M.with_market(good.drop("html"), markets).groupBy("crawl_id", "STAT").agg(F.max("fetched_at").alias("saved_at"))
    lines = M.last_on_page(M.parsed_line_rows(pages, markets), ["crawl_id", "STAT", "PLAYER"])
    return persist(lines.select("crawl_id", *M.LINE_COLUMNS).join(stamps, ["crawl_id", "STAT"]), "line_rounds")


def build_line_board_backfill(pages: DataFrame, markets: DataFrame, line_snapshots: DataFrame) -> DataFrame:
    """All lines on the board after each crawl round, in which a market may be stale.

    A market that a round did not post keeps the lines of the last round that did; before the
    first such round it has its latest save among ``line_snapshots``. Which round a market's
    lines come from is settled on a table of one row per market and round, to which the lines
    are then joined. A round whose fetches all failed posts nothing and leaves the board as
    it was.
    """
    rounds = stored_rounds(pages, markets)
    posted = rounds.select("crawl_id", "STAT").distinct().withColumn("source", F.col("crawl_id"))
    board = pages.select("crawl_id").distinct().select(
        "crawl_id", F.explode(F.array(*map(F.lit, schemas.MARKETS))).alias("STAT"))
    so_far = Window.partitionBy("STAT").orderBy("crawl_id").rowsBetween(Window.unboundedPreceding, 0)
    board = board.join(posted, ["crawl_id", "STAT"], "left").withColumn("source", F.last("source", True).over(so_far))
    from_rounds = board.where("source is not null").join(rounds.withColumnRenamed("crawl_id", "source"), ["STAT", "source"])
    saves = M.latest_saves(line_snapshots).join(fixed_dimension(markets.select("STAT")), "STAT", "left_semi")
    from_saves = board.where("source is null").join(saves, "STAT")
    stale = F.coalesce(F.col("source") != F.col("crawl_id"), F.lit(True))
    return from_rounds.unionByName(from_saves).select("crawl_id", *M.LINE_COLUMNS, "saved_at", stale.alias("IS_STALE"))


# Reference SQL (DuckDB). For each round it looks up the last earlier round with rows.
LINE_BOARD_BACKFILL_SQL = f"""WITH {M.PAGE_LINE_ROWS_CTE}, fresh AS (
  SELECT crawl_id, STAT, PLAYER, LINE, OVER, UNDER FROM parsed_lines
  QUALIFY row_number() OVER (PARTITION BY crawl_id, STAT, PLAYER ORDER BY page DESC NULLS LAST, pos DESC) = 1
), stamps AS (
  SELECT crawl_id, STAT, max(fetched_at) AS saved_at FROM market_pages GROUP BY ALL
), board AS (
  SELECT r.crawl_id, m.STAT, (SELECT max(f.crawl_id) FROM fresh f WHERE f.STAT = m.STAT AND f.crawl_id <= r.crawl_id) AS source
  FROM (SELECT DISTINCT crawl_id FROM odds_pages) r, markets m
)
SELECT b.crawl_id, b.STAT, f.PLAYER, f.LINE, f.OVER, f.UNDER, s.saved_at, b.source <> b.crawl_id AS IS_STALE
FROM board b JOIN fresh f ON f.STAT = b.STAT AND f.crawl_id = b.source
JOIN stamps s ON s.STAT = b.STAT AND s.crawl_id = b.source
UNION ALL
SELECT b.crawl_id, b.STAT, l.PLAYER, l.LINE, l.OVER, l.UNDER, l.saved_at, true
FROM board b JOIN (SELECT DISTINCT STAT, PLAYER, LINE, OVER, UNDER, saved_at FROM line_snapshots
                   QUALIFY rank() OVER (PARTITION BY STAT ORDER BY saved_at DESC) = 1) l ON l.STAT = b.STAT
WHERE b.source IS NULL"""
