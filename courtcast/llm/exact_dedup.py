"""Exact duplicates by progressive refinement.

Texts are told apart by length, then by a hash of their first characters, and only those
that still look alike are hashed in full. Groups are counted with partial aggregation and
joined to narrow rows, so a text with a billion copies is never gathered in one task.

Texts are equal when they are the same after lower-casing A-Z. A null text counts as
empty. Rows that repeat an id are told apart by nothing else, so all of them count in
``group_size`` and share one verdict.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.storage import stored

PREFIX_CHARS = 64


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case, all other characters unchanged; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose ``keys`` occur more than once."""
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return rows.join(stored(groups, "repeated-keys"), keys, "left_semi")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document that has copies: id, keep_id (largest id of its group), group_size."""
    text = normalised(F.col(text_col))
    measured = stored(docs.select(
        F.col(id_col).alias("id"), F.octet_length(F.coalesce(text_col, F.lit(""))).alias("length"),
        F.xxhash64(normalised(F.substring(text_col, 1, PREFIX_CHARS))).alias("prefix")), "text-lengths")
    alike = stored(repeated(repeated(measured, ["length"]), ["length", "prefix"]), "texts-alike")
    hashed = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col))
                    .join(alike.select("id").distinct().hint("merge"), "id", "left_semi")
                    .select("id", F.sha2(text, 256).alias("full")), "text-hashes")
    groups = hashed.groupBy("full").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return hashed.join(stored(groups.where("group_size > 1"), "copy-groups"), "full").drop("full")


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text a row with a larger id repeats."""
    dropped = duplicate_groups(docs, id_col, text_col).where("id <> keep_id").select(F.col("id").alias(id_col))
    return docs.join(stored(dropped.distinct(), "dropped-copies"), id_col, "left_anti").select(*docs.columns)
