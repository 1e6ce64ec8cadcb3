"""Removal of passages that an earlier document already has.

A passage repeats when ``window`` consecutive words also start in a document with a smaller
id. Three steps find every such window without comparing documents with each other:

1. From each text the phrases with the smallest hash in every stretch of a window are
   picked. Equal windows pick the same phrase, so a repeated passage always shares one.
   Phrases picked in two documents are confirmed as recurring.
2. The documents that hold recurring phrases are streamed in shards. Each shard's phrases
   are compiled into one Aho-Corasick automaton, which finds all their occurrences in it.
3. The windows around the occurrences are compared by hash over all documents.

Whole copies are found by a hash of all their words first: every word of a copy is covered.
A null or empty text has no words. Ids must not be null.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.storage import stored
from courtcast.llm.word_windows import blocks, words_of

WINDOW = 50
PHRASE = 8
SHARD_BYTES = 1 << 22


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each run of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def picked_phrases(hashes: np.ndarray, span: int) -> np.ndarray:
    """Places whose hash is the smallest of some run of ``span`` places."""
    if len(hashes) < span:
        return np.empty(0, np.int64)
    least = _sliding(hashes, span, np.minimum)
    edge = np.zeros(span - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), span, np.maximum) == hashes)


def phrases_of(texts: list[bytes | None], window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text of at least ``window`` words: its number, hash of all words, picked places, their hashes."""
    words = words_of(texts)
    hashes = words.windows(PHRASE)
    for i in np.flatnonzero(np.diff(words.first) >= window):
        own = hashes[words.first[i]:words.first[i + 1] - PHRASE + 1]
        at = picked_phrases(own, window - PHRASE + 1)
        yield i, words.whole(i), at, own[at]


def phrase_rows(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """id, whole (hash of all words), phrases (distinct picked hashes) of every long enough text."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                row, whole, phrases = [], [np.empty(0, np.uint64)], []
                for i, all_words, _, hashes in phrases_of(texts, window):
                    row.append(first + i)
                    whole.append(all_words)
                    phrases.append(np.unique(hashes).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(np.concatenate(whole).view(np.int64)),
                     pa.array(phrases, pa.list_(pa.int64()))], ["id", "whole", "phrases"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(pick, f"id {id_type}, whole long, phrases array<long>")


def windows_near_phrases(docs: DataFrame, window: int) -> DataFrame:
    """id, start and hash of the windows that hold a recurring phrase; docs: id, text, phrases."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(2)
            for first, texts in blocks(batch.column(1), SHARD_BYTES):
                hashes = words_of(texts)
                of_window = hashes.windows(window)
                split = [(text or b"").split() for text in texts]
                automaton = ahocorasick.Automaton()
                for i, _, at, phrases in phrases_of(texts, window):
                    recurring = np.isin(phrases.view(np.int64), listed[first + int(i)].values.to_numpy())
                    for k in at[recurring]:
                        phrase = f" {b' '.join(split[i][k:k + PHRASE]).decode('latin-1')} "
                        automaton.add_word(phrase, len(phrase))
                automaton.make_automaton()
                rows, starts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
                for i, words in enumerate(split if len(automaton) else []):
                    own = windows_holding(automaton, words, window)
                    rows.append(np.full(len(own), i))
                    starts.append(own)
                row, start = np.concatenate(rows), np.concatenate(starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + row)), pa.array(start),
                     pa.array(of_window[hashes.first[row] + start].view(np.int64))], ["id", "start", "words"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(locate, f"id {id_type}, start long, words long")


def windows_holding(automaton, words: list[bytes], window: int) -> np.ndarray:
    """Starts of the windows of ``words`` that hold an occurrence of a phrase of the automaton."""
    if len(words) < window:
        return np.empty(0, np.int64)
    text = b" %s " % b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    found = [end - length + 1 for end, length in automaton.iter(text.decode("latin-1"))]
    at = np.searchsorted(spaces, np.array(found, np.int64))
    change = np.zeros(len(words) + 2, np.int64)
    np.add.at(change, np.maximum(at + PHRASE - window, 0), 1)
    np.add.at(change, at + 1, -1)
    return np.flatnonzero(np.cumsum(change)[:len(words) - window + 1])


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """id, copy (all words repeat) and starts (of repeated windows) of documents that repeat earlier ones."""
    picked = stored(phrase_rows(docs, id_col, text_col, window), "picked-phrases")
    originals = stored(picked.groupBy("whole").agg(F.min("id").alias("original")), "first-copies")
    copies = stored(picked.select("id", "whole").join(originals, "whole").where("id > original").select("id").distinct(), "copies")
    distinct = picked.join(copies, "id", "left_anti")

    phrases = stored(distinct.select("id", F.explode("phrases").alias("phrase")), "phrases")
    recurring = phrases.groupBy("phrase").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    listed = (phrases.join(stored(recurring.select("phrase"), "recurring-phrases"), "phrase", "left_semi")
              .groupBy("id").agg(F.collect_set("phrase").alias("phrases")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(stored(listed, "phrases-by-text"), "id")

    near = stored(windows_near_phrases(texts, window), "windows")
    earliest = near.groupBy("words").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    repeated = near.join(stored(earliest.select("words", "first"), "repeated-windows"), "words").where("id > first")
    starts = repeated.groupBy("id").agg(F.collect_set("start").alias("starts"))
    none = F.array().cast("array<long>")
    return stored(starts.select("id", F.lit(False).alias("copy"), "starts").unionByName(
        copies.select("id", F.lit(True).alias("copy"), none.alias("starts"))), "passages")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """id, n_words, n_removed and kept (the other words, joined by one space) of every row."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            texts = batch.column(1).cast(pa.binary())
            for text, copy, starts in zip(texts, batch.column(2), batch.column(3)):
                words = (text.as_py() or b"").split()
                left = [] if copy.as_py() else words
                if starts.is_valid and len(starts.values):
                    change = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    change[at] += 1
                    np.add.at(change, at + window, -1)
                    left = [words[k] for k in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                total.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode("utf-8"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                [id_col, "n_words", "n_removed", "kept"])

    found = repeated_windows(docs, id_col, text_col, window)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(found, "id", "left")
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(remove, f"`{id_col}` {id_type}, n_words long, n_removed long, kept string")
