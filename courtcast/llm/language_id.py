"""Language identification with multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled text in one distributed pass; the counts
kept are languages x buckets, so their size does not depend on the corpus. Scoring looks
the buckets of a batch of texts up in the broadcast log-probability matrix and sums them
per text.

A null text, or one without letters, has no language: prediction ``und`` with score 0.
Labelled rows whose language is null are not used. With no labelled row at all every
prediction is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
LETTER = r"\p{L}"
BUCKET_BITS = 16
ORDERS = (1, 2, 3)
BLOCK_CHARS = 1 << 19
_MIX = np.uint32(0x9E3779B1)


def text_blocks(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first, end, code points, start of each text), about BLOCK_CHARS long.

    Every text is lower-cased and closed by a line end, so it is never empty.
    """
    first, size, lowered = 0, 0, []
    for i, text in enumerate(texts):
        lowered.append((text or "").lower() + "\n")
        size += len(lowered[-1])
        if size >= BLOCK_CHARS or i == len(texts) - 1:
            points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
            starts = np.cumsum([0] + [len(t) for t in lowered[:-1]])
            yield first, i + 1, points, starts
            first, size, lowered = i + 1, 0, []


def ngram_buckets(points: np.ndarray, bits: int = BUCKET_BITS) -> Iterator[np.ndarray]:
    """For each order n, the bucket of the n-gram that starts at each code point.

    The last places have no room for a whole n-gram and repeat the first bucket's value
    of a shorter one; they only hold line ends.
    """
    code = np.zeros(len(points), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        after = np.full(len(points), ord("\n"), np.uint32)
        after[:len(points) - n + 1] = points[n - 1:]
        code = (code ^ after) * _MIX
        code ^= code >> np.uint32(15)
        if n in ORDERS:
            yield (code >> np.uint32(32 - bits)).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[l, b]``: log probability of bucket b in language l; ``prior[l]`` likewise."""

    languages: list[str]
    log_prob: np.ndarray
    prior: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        named, scores = [], [np.empty(0)]
        for _, _, points, starts in text_blocks(texts):
            total = np.repeat(self.prior[:, None], len(starts), 1)
            for buckets in ngram_buckets(points):
                for k, row in enumerate(self.log_prob):
                    total[k] += np.add.reduceat(row[buckets], starts, dtype=np.float64)
            best = total.argmax(0)
            named += [self.languages[k] for k in best]
            scores.append(1 / np.exp(total - total.max(0)).sum(0))
        return named, np.concatenate(scores)


def count_ngrams(labelled: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Columns lang, bucket, n and texts: n-gram counts of all texts by language.

    Texts per language are counted under bucket -1.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            texts = batch.column(0).to_pylist()
            for lang in set(langs):
                own = [texts[i] for i in np.flatnonzero(langs == lang)]
                total = totals.setdefault(lang, np.zeros((1 << BUCKET_BITS) + 1, np.int64))
                total[-1] += len(own)
                for _, _, points, _ in text_blocks(own):
                    for buckets in ngram_buckets(points):
                        total[:-1] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array(np.where(found == len(total) - 1, -1, found), pa.int32()),
                 pa.array(total[found])], ["lang", "bucket", "n"])

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    return (rows.where("text is not null and lang is not null")
            .mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          smoothing: float = 0.5) -> LanguageModel:
    """Fit on every labelled row. Gathers languages x buckets counts, whatever the rows."""
    counts = count_ngrams(labelled, text_col, lang_col).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), 1 << BUCKET_BITS))
    texts = np.zeros(len(languages))
    place = counts["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(int)
    bucket, n = counts["bucket"].to_numpy(), counts["n"].to_numpy()
    table[place[bucket >= 0], bucket[bucket >= 0]] = n[bucket >= 0]
    texts[place[bucket < 0]] = n[bucket < 0]
    table += smoothing
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32),
                         np.log(texts / max(texts.sum(), 1)))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row, with ``lang_pred`` and ``score`` (0 to 1)."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select(*keep, F.col(text_col).alias("__text"),
                       F.coalesce(F.col(text_col).rlike(LETTER), F.lit(False)).alias("__letters"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, texts, letters = batch.columns
            letters = np.asarray(letters.to_pylist(), bool)
            named = np.full(len(letters), UNDETERMINED, object)
            scores = np.zeros(len(letters))
            if shared.value.languages and letters.any():
                named[letters], scores[letters] = shared.value.predict(
                    texts.filter(pa.array(letters)).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(named, pa.string()), pa.array(scores)], [*keep, "lang_pred", "score"])

    schema = docs.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(score, schema)
