"""Parsing of archived sportsbook pages.

Pages are parsed where they are read, a batch of them at a time, and only their parsed
rows move on. Plain counts of a page's parts are native expressions.
Limits: flat tables with one header row and no row or column spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from courtcast.functions import scalars as S
from courtcast.functions import text as X
from courtcast.sources import page_reader
from courtcast.sources.page_reader import CELL, OPEN_CLASS, ROW, TABLE_BODY, TABLE_SPLIT, TITLE_CLASS

def openings(html: Column, cls: str) -> Column:
    """For each tag that carries ``cls``: its name and all that follows the tag.

    The page is cut at the class name, which is a plain text search; what stands on either
    side of a cut then shows whether it lies in a tag's class attribute.
    """
    def found(pieces):
        count = F.greatest(F.size(pieces) - 1, F.lit(0))
        sides = F.transform(F.arrays_zip(F.slice(pieces, 1, count).alias("before"), F.slice(pieces, 2, count).alias("after")),
                            lambda x: F.struct(F.substring_index(x["before"], "<", -1).alias("tag"), x["after"].alias("after")))
        inside = F.filter(sides, lambda x: x["tag"].rlike(OPEN_CLASS) & ~x["after"].rlike(r"^[\w-]"))
        return F.transform(inside, lambda x: F.struct(
            F.regexp_extract(x["tag"], "^[A-Za-z0-9]+", 0).alias("tag"),
            F.substr(x["after"], F.locate(">", x["after"]) + 1).alias("rest")))

    return X.with_value(F.split(html, cls), found)


def _cells(row_html: Column) -> Column:
    return F.transform(F.regexp_extract_all(row_html, F.lit(CELL), 1), X.cell_text)


_TABLES_TYPE = "array<struct<table_no:int,block_no:int,header:array<string>,rows:array<string>>>"


def tables_expr(html: Column) -> Column:
    """Array of tables in page order: struct(table_no, block_no, header, rows).

    ``block_no`` is the number of title wrappers before the table (null before the
    first), ``header`` the first row's cell texts and ``rows`` the HTML of the
    remaining rows. One left fold over the page split at each ``<table`` carries
    the running count of title wrappers, so the page is scanned once.
    """
    pieces = F.split(html, TABLE_SPLIT)
    start = F.struct(F.array().cast("array<struct<table_no:int,block_no:int,body:string>>").alias("tables"),
                     F.lit(0).alias("wrappers"), F.lit(0).alias("index"))

    def step(acc, piece):
        table = F.struct(acc["index"].alias("table_no"),
                         F.when(acc["wrappers"] > 0, acc["wrappers"]).alias("block_no"),
                         F.regexp_extract(piece, TABLE_BODY, 1).alias("body"))
        return F.struct(
            F.when(acc["index"] > 0, F.array_append(acc["tables"], table)).otherwise(
                acc["tables"]).alias("tables"),
            (acc["wrappers"] + F.size(openings(piece, TITLE_CLASS))).alias("wrappers"),
            (acc["index"] + 1).alias("index"))

    found = F.aggregate(pieces, start, step)["tables"]

    def shape(t):
        rows = F.regexp_extract_all(t["body"], F.lit(ROW), 1)
        return F.struct(
            t["table_no"].alias("table_no"), t["block_no"].alias("block_no"),
            _cells(F.get(rows, 0)).alias("header"),
            F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0))).alias("rows"))

    return F.coalesce(F.transform(found, shape), F.array()).cast(_TABLES_TYPE)


ROWS_AT_ONCE = 20_000


def _parsed(pages: DataFrame, keep: list[str], parse: Callable[[str], list[tuple]], numbers: list[str],
            texts: list[str]) -> DataFrame:
    """A row for each tuple that ``parse`` finds in a page, beside the page's ``keep`` columns."""
    names = [*keep, *numbers, *texts]
    kinds = [pa.int32()] * len(numbers) + [pa.string()] * len(texts)

    def rows(batch: pa.RecordBatch, at: list[int], found: list[tuple]) -> pa.RecordBatch:
        kept = [column.take(pa.array(at, pa.int64())) for column in batch.columns[:-1]]
        return pa.RecordBatch.from_arrays([*kept, *[pa.array(v, kind) for v, kind in zip(zip(*found), kinds)]], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []
            for i, html in enumerate(batch.column(len(keep))):
                own = parse(html.as_py() or "")
                at += [i] * len(own)
                found += own
                if len(found) >= ROWS_AT_ONCE:
                    yield rows(batch, at, found)
                    at, found = [], []
            if found:
                yield rows(batch, at, found)

    kept = [StructField(field.name, field.dataType) for field in pages.select(*keep).schema]
    schema = StructType([*kept, *[StructField(c, IntegerType()) for c in numbers], *[StructField(c, StringType()) for c in texts]])
    return pages.select(*keep, "html").mapInArrow(read, schema)


def page_blocks(pages: DataFrame, keep=("url", "fetched_at")) -> DataFrame:
    """Each game block of every page: ``keep`` + block_no, AWAY, HOME, DATE_LABEL."""
    return _parsed(pages, list(keep), page_reader.game_blocks, ["block_no"], ["AWAY", "HOME", "DATE_LABEL"])


def page_table_rows(pages: DataFrame, keep=("url", "fetched_at")) -> DataFrame:
    """Every body row of every table of every page, with its block attached.

    Columns: ``keep`` + table_no, row_no, block_no, AWAY, HOME, DATE_LABEL, PLAYER,
    OVER, UNDER (cell texts, null where the header lacks the column).
    """
    columns = ("PLAYER", "OVER", "UNDER")
    return _parsed(pages, list(keep), lambda html: page_reader.table_rows(html, columns),
                   ["table_no", "row_no", "block_no"], ["AWAY", "HOME", "DATE_LABEL", *columns])


def html_table_rows(pages: DataFrame) -> DataFrame:
    """Each table body row of each page as PLAYER, OVER and UNDER cell texts."""
    return page_table_rows(pages).select(
        "url", "fetched_at", "table_no", "row_no", "PLAYER", "OVER", "UNDER")


def html_matchups(pages: DataFrame) -> DataFrame:
    """Each game block of each page as away code, home code and date label."""
    return page_blocks(pages)


def page_counts(pages: DataFrame) -> DataFrame:
    """Per page: games (title wrappers), tables, body rows and unreadable odds cells."""
    n_games = F.size(openings(F.col("html"), TITLE_CLASS))
    parsed = pages.select("*", n_games.cast("int").alias("n_games"),
                          tables_expr(F.col("html")).alias("_tables"))

    def odds_cells(t, name):
        pos = F.array_position(t["header"], name).cast("int")
        return F.transform(t["rows"], lambda r: F.get(_cells(r), pos - 1))

    per_table = F.transform(F.col("_tables"), lambda t: F.struct(
        F.size(t["rows"]).alias("rows"),
        F.size(F.filter(odds_cells(t, "OVER"), lambda c: ~S.odds_cell_readable(c, "O"))).alias("bad_o"),
        F.size(F.filter(odds_cells(t, "UNDER"), lambda c: ~S.odds_cell_readable(c, "U"))).alias("bad_u")))
    counted = parsed.select("*", per_table.alias("_counts"))

    def total(field):
        return F.aggregate(F.col("_counts"), F.lit(0), lambda a, c: a + c[field]).cast("int")

    return counted.select(
        *[c for c in pages.columns], "n_games",
        F.size("_tables").cast("int").alias("n_tables"),
        total("rows").alias("n_rows"), total("bad_o").alias("n_bad_over"),
        total("bad_u").alias("n_bad_under"))


# Reference SQL (DuckDB). It splits pages on "<table" and "<tr>" and assumes the
# PLAYER | OVER | UNDER column order, sharing no code with the expressions above.
_TEXT = ("trim(regexp_replace(replace(replace(replace(replace(replace("
         "regexp_replace({c}, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '&#39;', ''''), "
         "'&quot;', '\"'), '&amp;', '&'), chr(160), ' '), '\\s+', ' ', 'g'))")

HTML_TABLE_ROWS_SQL = """WITH pieces AS (
  SELECT url, fetched_at, string_split_regex(html, '<table') AS p FROM odds_pages
), tables AS (
  SELECT url, fetched_at, CAST(i - 1 AS INTEGER) AS table_no,
         regexp_extract_all(split_part(p[i], '</table>', 1), '(?s)<tr>(.*?)</tr>', 1) AS trs
  FROM (SELECT url, fetched_at, p, unnest(generate_series(2, len(p))) AS i FROM pieces WHERE len(p) >= 2)
), body AS (
  SELECT url, fetched_at, table_no, CAST(j - 1 AS INTEGER) AS row_no,
         regexp_extract_all(trs[j], '(?s)<t[hd][^>]*>(.*?)</t[hd]>', 1) AS cells
  FROM (SELECT *, unnest(generate_series(2, len(trs))) AS j FROM tables WHERE len(trs) >= 2)
)
SELECT url, fetched_at, table_no, row_no, """ + ", ".join(
    _TEXT.format(c=f"cells[{k}]") + f" AS {n}" for k, n in ((1, "PLAYER"), (2, "OVER"), (3, "UNDER"))) + """
FROM body"""

HTML_MATCHUPS_SQL = """WITH b AS (
  SELECT url, fetched_at,
         regexp_extract_all(html, '(?s)<div class="sportsbook-event-accordion__title-wrapper">(.*?)</div>', 1) AS t,
         regexp_extract_all(html, '(?s)<span class="sportsbook-event-accordion__date">(.*?)</span>', 1) AS d
  FROM odds_pages
), n AS (
  SELECT url, fetched_at, t, d, unnest(generate_series(1, least(len(t), len(d)))) AS i FROM b
  WHERE least(len(t), len(d)) > 0
)
SELECT url, fetched_at, CAST(i AS INTEGER) AS block_no,
       nullif(regexp_extract(regexp_extract_all(t[i], 'src="([^"]*)"', 1)[1], '([^/]*)\\.png', 1), '') AS AWAY,
       nullif(regexp_extract(regexp_extract_all(t[i], 'src="([^"]*)"', 1)[2], '([^/]*)\\.png', 1), '') AS HOME,
       trim(d[i]) AS DATE_LABEL
FROM n"""
