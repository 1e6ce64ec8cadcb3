"""Scoring of texts by logistic context mixing: their log probability and bits per byte.

A text's bytes, closed by an end mark, are predicted bit by bit. For each length of context
one predictor looks up the bytes before in a hashed table of what followed them in the
learning texts. Mixing adds the predictors' log odds, each times a weight; a gate picks the
set of weights by the bit's place in its byte and by whether the byte before is part of a word.
Every text starts with the same weights and refines them online, a few bytes at a time, so
its score depends on the text and the tables alone.

All learning texts are counted. The tables have a fixed size, so they can be sent to every
task; in larger corpora more contexts share an entry. Null counts as empty; an empty text is
its end mark alone. Repeated rows count, and are scored, each time. Without learning texts
every bit has odds of one to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.word_windows import blocks

CONTEXTS = (3, 4, 6)  # bytes looked at by each predictor
ROW_BITS = 17  # each table has 2 ** ROW_BITS rows, with a count for each value of half a byte
PART = 1 << 14  # counts in one row on the way from a task to the sum
SCALE = 12  # log odds are kept as whole twelfths
LEAST = 0.1  # added to both counts of a bit
START_WEIGHT = 0.25
RATE = 0.005
STEPS = (16, 1024)  # bytes between refinements: at first, and at most
LONG_STEP = 64  # refinements after more bytes go by the mean over so many
END = b"\xff"
LEAD = bytes(8)  # stands before every text, so that contexts never reach into another one
BLOCK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


class TextBytes:
    """The bytes to predict of a block of texts, and the table entries they fall into."""

    def __init__(self, texts: list[bytes | None]):
        joined = b"".join(LEAD + (text or b"") + END for text in texts)
        self.lengths = np.array([len(text or b"") + 1 for text in texts])
        self.first = np.cumsum(self.lengths) - self.lengths
        at = np.arange(self.lengths.sum()) + np.repeat(np.arange(1, len(texts) + 1) * len(LEAD), self.lengths)
        self.codes = np.frombuffer(joined, np.uint8)[at]
        self.before = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))[at - 8]  # the last byte is the highest

    def entries(self, context: int) -> Iterator[np.ndarray]:
        """Where the upper half of each byte is counted, then where its lower half is."""
        high, low = (self.codes >> 4).astype(np.uint64), self.codes & 15
        seen = (self.before >> np.uint64(64 - 8 * context)) * _ODD
        seen ^= seen >> np.uint64(32)
        for half, value in ((seen, high), (seen + high + np.uint64(1), low)):
            yield (half * _ODD >> np.uint64(64 - ROW_BITS)).view(np.int64) << 4 | value.astype(np.int64)


def log_odds(counts: np.ndarray) -> np.ndarray:
    """For each count of a half byte, the log odds of its four bits, as four bytes in one number."""
    rows = counts.reshape(-1, 16).astype(float)
    out = np.zeros((len(rows), 16, 4), np.int8)
    for bit in range(4):
        zero, one = np.moveaxis(rows.reshape(len(rows), 1 << bit, 2, 8 >> bit).sum(3), 2, 0)
        odds = np.clip(np.rint(np.log((one + LEAST) / (zero + LEAST)) * SCALE), -127, 127)
        out[:, :, bit] = np.repeat(odds, 16 >> bit, axis=1)
    return out.view(np.uint32).ravel()


def _context_odds(docs: DataFrame, text_col: str) -> DataFrame:
    """Log odds from the counts of all texts: context number, part of its table, that part."""
    size = 16 << ROW_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(CONTEXTS), size), np.int64)
        for batch in batches:
            for _, texts in blocks(batch.column(0), 2 * BLOCK_BYTES):
                data = TextBytes(texts)
                for own, context in zip(total, CONTEXTS):
                    for entries in data.entries(context):
                        own += np.bincount(entries, minlength=size)
        for k, own in enumerate(total):
            for part in range(size // PART):
                yield _part(k, part, pa.compress(own[part * PART:(part + 1) * PART], "zstd", asbytes=True))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for context, part, counts in zip(*(column.to_pylist() for column in batch.columns)):
                own = np.frombuffer(pa.decompress(counts, 8 * PART, "zstd"), np.int64)
                sums[context, part] = sums.get((context, part), 0) + own
        for (context, part), own in sums.items():
            yield _part(context, part, log_odds(own).tobytes())

    return (docs.select(text_col).mapInArrow(count, "context int, part int, values binary")
            .repartition("context", "part").mapInArrow(add, "context int, part int, values binary"))


def _part(context: int, part: int, values: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"context": context, "part": part, "values": values}], schema=pa.schema(
        [("context", pa.int32()), ("part", pa.int32()), ("values", pa.binary())]))


def learn(docs: DataFrame, text_col: str = "text") -> Broadcast:
    """The tables of all predictors, from all texts of ``docs``."""
    tables = np.zeros((len(CONTEXTS), 16 << ROW_BITS), np.uint32)
    for row in _context_odds(docs, text_col).collect():  # as many parts as the tables have
        tables[row.context, row.part * PART:(row.part + 1) * PART] = np.frombuffer(row["values"], np.uint32)
    return docs.sparkSession.sparkContext.broadcast(tables)


_SIGNS = np.array([[(value >> 7 - bit & 1) * 2 - 1 for bit in range(8)] for value in range(256)], np.int8).view(np.uint64).ravel()

_IN_WORD = np.array([value >= 128 or chr(value).isalnum() for value in range(256)], np.float32)
_EVEN = float(np.log(np.float32(2)))  # what a bit beyond the end adds


def log_probabilities(texts: list[bytes | None], tables: np.ndarray) -> np.ndarray:
    """The natural log of each text's probability."""
    order = np.argsort([-len(text or b"") for text in texts], kind="stable")
    data = TextBytes([texts[i] for i in order])
    odds = np.empty((len(CONTEXTS), len(data.codes), 2), np.uint32)
    for own, table, context in zip(odds, tables, CONTEXTS):
        for half, entries in enumerate(data.entries(context)):
            own[:, half] = table.take(entries)
    odds = odds.reshape(len(CONTEXTS), -1).view(np.uint64)
    gates = _IN_WORD.take((data.before >> np.uint64(56)).view(np.int64))

    weights = np.full((len(CONTEXTS), 8 * len(texts)), START_WEIGHT, np.float32)
    extra = np.zeros_like(weights)  # added where the gate is open
    total = np.zeros(len(texts))
    active, start, step = len(texts), 0, STEPS[0]
    while start < data.lengths[0]:
        active = int(np.searchsorted(-data.lengths[:active], -start))  # longest texts come first
        when = start + np.arange(step)[:, None]
        live = when < data.lengths[:active]
        at = np.where(live, data.first[:active] + when, 0)
        wide = (step, 8 * active)
        bits = _SIGNS.take(data.codes.take(at)) * live  # zero beyond the end: no bits there
        signs = bits.view(np.int8).reshape(wide).astype(np.float32)
        gate = np.repeat(gates.take(at), 8, axis=1)
        inputs = [own.take(at).view(np.int8).reshape(wide).astype(np.float32) for own in odds]
        mixed, gated, product = np.zeros(wide, np.float32), np.zeros(wide, np.float32), np.empty(wide, np.float32)
        for own, plain, more in zip(inputs, weights[:, :wide[1]], extra[:, :wide[1]]):
            mixed += np.multiply(own, plain, out=product)
            gated += np.multiply(own, more, out=product)
        mixed += np.multiply(gated, gate, out=gated)
        mixed *= signs
        mixed *= np.float32(-1 / SCALE)
        against = np.exp(np.minimum(mixed, 40, out=mixed), out=mixed)
        both = against + 1
        total[:active] -= (np.log(both).sum(0, dtype=float) - (signs == 0).sum(0) * _EVEN).reshape(active, 8).sum(1)
        errors = np.divide(against, both, out=against)
        errors *= signs
        errors *= np.float32(RATE / SCALE * min(1, LONG_STEP / step))
        np.multiply(errors, gate, out=gated)
        for own, plain, more in zip(inputs, weights[:, :wide[1]], extra[:, :wide[1]]):
            plain += np.einsum("se,se->e", own, errors)
            more += np.einsum("se,se->e", own, gated)
        start += step
        step = min(STEPS[1], max(STEPS[0], start // 4))
    out = np.empty(len(texts))
    out[order] = total
    return out


def with_scores(docs: DataFrame, tables: Broadcast, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the log10 probability of the text, and ``bits_per_byte``.

    The end mark counts as a byte. Columns of these names in ``docs`` are replaced.
    """
    others = [c for c in docs.columns if c not in (text_col, "score", "bits_per_byte")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch.column(len(others)), BLOCK_BYTES):
                found = log_probabilities(texts, tables.value)
                sizes = np.array([len(text or b"") + 1 for text in texts])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, len(texts)).columns, pa.array(found / np.log(10)), pa.array(-found / np.log(2) / sizes)],
                    [*others, text_col, "score", "bits_per_byte"])

    docs = docs.select(*others, text_col)
    return docs.mapInArrow(score, docs.withColumns({c: F.lit(None).cast("double") for c in ("score", "bits_per_byte")}).schema)
