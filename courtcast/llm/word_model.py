"""Scoring of texts by the frequencies of their words.

Words are runs of bytes other than space and the control characters 9 to 13, with A to Z in
lower case; every text is closed by an end token. A token's probability is its smoothed
share of all tokens of the learning texts. The vocabulary grows with the corpus, so it is
never gathered in one place: texts are coded in blocks, each block's distinct words are
counted with those of all others, and the counts go back to the block.

Null and empty texts are the end token alone. Repeated rows count, and are scored, each time.
Without learning texts all scores are zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from courtcast.llm.storage import stored
from courtcast.llm.word_windows import blocks

BLOCK_BYTES = 1 << 22
SMOOTHING = 0.1
END = b""  # no word is empty
RESULTS = ("n_tokens", "n_known", "train_tokens", "base_score")


def _coded_blocks(docs: DataFrame, learning: Column, text_col: str, keep: list[str]) -> DataFrame:
    """Texts as numbers of words, and the words they stand for, which are numbered by block.

    Rows of texts have the kept columns and ``__numbers``; rows of words have ``__at``, the
    number of the word in its block, ``__word`` and ``__learnt``, how often it is learnt there.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, texts in blocks(batch.column(len(keep)), BLOCK_BYTES):
                own, count = batch.slice(at, len(texts)), len(texts)
                numbers: dict[bytes, int] = {}
                coded = [np.array([numbers.setdefault(word, len(numbers)) for word in [*(text or b"").lower().split(), END]],
                                  np.uint32) for text in texts]
                learnt = [x for x, use in zip(coded, own.column(len(keep) + 1).to_pylist()) if use]
                counts = np.bincount(np.concatenate([*learnt, np.empty(0, np.uint32)]), minlength=len(numbers))
                none = lambda kind, size=count: pa.nulls(size, kind)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[:len(keep)], pa.array([block] * count), pa.array([x.tobytes() for x in coded], pa.binary()),
                     none(pa.int64()), none(pa.binary()), none(pa.int64())], names)
                yield pa.RecordBatch.from_arrays(
                    [*[none(column.type, len(numbers)) for column in own.columns[:len(keep)]],
                     pa.array([block] * len(numbers)), none(pa.binary(), len(numbers)), pa.array(np.arange(len(numbers))),
                     pa.array(list(numbers), pa.binary()), pa.array(counts)], names)
                block += 1

    own = {"__block": "long", "__numbers": "binary", "__at": "long", "__word": "binary", "__learnt": "long"}
    names = [*keep, *own]
    schema = StructType([StructField(field.name, field.dataType) for field in docs.select(*keep).schema]
                        + [StructField(name, BinaryType() if kind == "binary" else LongType()) for name, kind in own.items()])
    return docs.select(*keep, text_col, F.coalesce(learning, F.lit(False)).alias("__learning")).mapInArrow(code, schema)


def word_scores(docs: DataFrame, learning: Column, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, with the scores of its words.

    ``learning`` says which rows to learn from. New columns, in place of any of these names:
    ``n_tokens``; ``n_known``, the tokens that the learning texts have; ``train_tokens``,
    the number of tokens learnt from; ``base_score``, the text's log10 probability.
    """
    keep = [c for c in docs.columns if c not in (text_col, *RESULTS)]
    coded = stored(_coded_blocks(docs, learning, text_col, keep), "coded-texts")
    texts, words = coded.where("__word is null").select("__block", "__numbers", *keep), coded.where("__word is not null")
    same = Window.partitionBy("__word")  # at most one row per block, so no word is hot
    counted = stored(words.select(F.col("__block").alias("of"), F.col("__at").alias("at"), F.sum("__learnt").over(same).alias("n"),
                                  (F.col("__block") == F.min("__block").over(same)).alias("first")).where("n > 0"), "word-counts")
    totals = counted.where("first").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("n").alias("words")).first()
    tokens, floor = totals.tokens, np.log10(totals.tokens + SMOOTHING * (totals.words + 1))

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        numbers = [np.frombuffer(x, np.uint32) for x in texts.column("__numbers").to_pylist()]
        counts = np.zeros(max(int(x.max()) for x in numbers) + 1, np.int64)
        counts[found.column("at").to_numpy()] = found.column("n").to_numpy()
        logs = np.log10(counts + SMOOTHING)
        return pa.table([*[texts.column(c) for c in keep], pa.array([len(x) for x in numbers], pa.int64()),
                         pa.array([int(np.count_nonzero(counts[x])) for x in numbers], pa.int64()),
                         pa.array([tokens] * len(numbers), pa.int64()),
                         pa.array([float(logs[x].sum() - len(x) * floor) for x in numbers], pa.float64())], [*keep, *RESULTS])

    schema = StructType([*texts.select(*keep).schema, *[StructField(c, DoubleType() if c == "base_score" else LongType())
                                                        for c in RESULTS]])
    return texts.groupBy("__block").cogroup(counted.select("of", "at", "n").groupBy("of")).applyInArrow(score, schema)
