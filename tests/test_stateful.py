"""Upserts, streams and the resumable refresh: same results however the work is cut."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from courtcast.sources.landed import Landed


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_line_history_appends_new_crawls_once(spark, sf001, scratch):
    from courtcast.plans import markets
    L = Landed(spark, sf001)
    root = f"{scratch}/history"
    last = L.odds_pages.select(F.max("crawl_id")).first()[0]
    early = markets.append_line_history(spark, L.odds_pages.where(F.col("crawl_id") < last),
                                        L.markets, root)
    assert early.where(F.col("crawl_id") == last).count() == 0
    full = markets.append_line_history(spark, L.odds_pages, L.markets, root)
    again = markets.append_line_history(spark, L.odds_pages, L.markets, root)
    direct = markets.build_line_history(L.odds_pages, L.markets, spark)
    assert same_rows(full, direct) and same_rows(again, direct)


def _arrivals(spark, df, order, parts, folder):
    """Split a landed table into ``parts`` arrival files (made up for the test) in ``folder``."""
    tagged = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    names = []
    for i in range(1, parts + 1):
        out = f"{folder}_tmp{i}"
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        names.append((f"{out}/{part}", f"arrival{i}.parquet"))
    os.makedirs(folder)
    return names


def test_line_history_takes_in_pages_that_arrive_late(spark, sf001, scratch):
    from courtcast.plans import markets
    L = Landed(spark, sf001)
    early = L.odds_pages.where(F.abs(F.hash("url")) % 2 == 0)
    markets.append_line_history(spark, early, L.markets, f"{scratch}/history")
    full = markets.append_line_history(spark, L.odds_pages, L.markets, f"{scratch}/history")
    assert same_rows(full, markets.build_line_history(L.odds_pages, L.markets, spark))
