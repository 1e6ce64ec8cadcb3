"""Text-preparation jobs over landed tables: each a function of (spark, data_dir).

They apply the operators of this package with production settings and reduce long results
(token ids, texts, spans) to counts and digests that are cheap to store and compare.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm import (byte_bpe, context_mixing, exact_dedup, language_id, license_scan, near_dedup, packing, page_text,
                           quality_rules, repeated_passages, secret_scan, token_alignment, whitening,
                           word_model)
from courtcast.llm.rank_encoding import rank_encoder

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the byte-level vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)) as lines:
        return byte_bpe.read_ranks(lines)


def special_tokens(folder: str | None = None) -> dict[str, int]:
    """Tokens that stand outside the ranks of the same vocabulary, with their ids."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        return file.read()


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text, decode its ids again: token count and digests of ids and bytes."""
    ranks = token_ranks()
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark, data_dir), ranks), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 1024 tokens as possible: places and digests of the pieces."""
    return pack(documents(spark, data_dir)).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                                   "sequence_id", "offset")


def pack(docs: DataFrame) -> DataFrame:
    shared, special = docs.sparkSession.sparkContext.broadcast(token_ranks()), special_tokens()
    return packing.pack_documents(docs, lambda: rank_encoder(shared, special))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules, and whether the text is kept."""
    docs = documents(spark, data_dir)
    m = F.col("m")
    failed = (m.n_words < 10) | (100 * m.n_repeat_words > 20 * m.n_words)
    return docs.select("doc_id", "lang", quality_rules.text_measures(docs.text).alias("m")).select(
        "doc_id", m.n_words.alias("n_words"), m.word_chars.alias("word_chars"), m.n_symbols.alias("n_symbols"),
        m.n_dup_lines.alias("n_dup_lines"), m.n_repeat_words.alias("n_repeat_words"), failed.alias("base_failed"),
        (~failed & quality_rules.accepted(m, F.col("lang"))).alias("kept"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every text: counts of the common kinds, digest of their spans, all spans."""
    common = ("assign", "access", "hex")
    found = secret_scan.find_secrets(documents(spark, data_dir))
    spans = lambda column: F.array_join(F.transform(
        column, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    of = lambda *kinds: F.filter("secrets", lambda s: s.kind.isin(*kinds))
    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in common],
                        F.sha2(spans(of(*common)), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of it that stays, its number of copies and its digest."""
    docs = documents(spark, data_dir)
    digests = docs.select("doc_id", F.sha2(exact_dedup.normalised(docs.text), 256).alias("text_sha256"))
    groups = exact_dedup.duplicate_groups(docs).distinct()
    return digests.join(groups, digests.doc_id == groups.id, "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"), "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates; the smallest id of a group is kept."""
    found = near_dedup.near_duplicates(documents(spark, data_dir), percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text, learnt from three quarters of the labelled documents."""
    docs = documents(spark, data_dir)
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = language_id.train(docs.where(part != 2))
    return language_id.identify(docs.withColumn("held_out", part == 2), model, keep=("doc_id", "held_out"))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without passages of 50 words that an earlier document has."""
    left = repeated_passages.remove_repeated_passages(documents(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices that each document holds."""
    found = license_scan.find_licenses(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    found = page_text.extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every text."""
    a, b = token_alignment.ByteLevelTokens(spark, token_ranks()), token_alignment.SentencePieces(spark, piece_model())
    aligned = token_alignment.align_tokens(documents(spark, data_dir), a, b, outputs=("n_a", "n_b", "links", "groups"))
    n_links = (F.octet_length("links") / 4).cast("long")
    narrow = aligned.select("doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "links",
                            F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    return token_alignment.with_link_counts(narrow, a, b).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct embeddings."""
    return whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every text is to a model of nine tenths of all texts, and to their word frequencies."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
    scored = context_mixing.with_scores(docs, context_mixing.learn(docs.where("not held_out")))
    return word_model.word_scores(scored, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
