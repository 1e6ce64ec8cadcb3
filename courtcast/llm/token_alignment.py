"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers see the text with a space in front. Wherever a token of each ends at the same
byte the text is cut, and the two tokens are linked; between two cuts lies a group of tokens
that stand for the same bytes. The cuts of a whole block of texts are found in lockstep: one
vector holds the current token of either tokenizer for every text, each step advances the one
that ends first (both where they end together), and finished texts leave the vector. Long
texts take part as several lanes.

Linked tokens end together, so the shorter one is a suffix of the longer. The pairs that can
be linked at all are therefore known from the two vocabularies and few; link counts are kept
as one array over them, whatever the corpus.

A text that is null or empty, or that either tokenizer does not reproduce byte by byte, has
no tokens. Rows that repeat an id or a text are each aligned; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm.rank_encoding import rank_encoder
from courtcast.llm.storage import stored
from courtcast.llm.word_windows import blocks

LANE_BYTES = 512
IDS = "<u4"


class ByteLevelTokens:
    """Byte-level BPE by ranks; the strings of special tokens are ordinary text."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self.ranks = spark.sparkContext.broadcast(ranks)

    def __getstate__(self):
        return {"ranks": self.ranks}

    @cached_property
    def tokens(self) -> list[bytes]:
        """The bytes of each token, by id."""
        by_id = {i: token for token, i in self.ranks.value.items()}
        return [by_id.get(i, b"") for i in range(max(by_id) + 1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        encode = rank_encoder(self.ranks)
        return [encode(" " + text) for text in texts]


class SentencePieces:
    """A SentencePiece model with byte fallback; it puts the space in front by itself."""

    def __init__(self, spark: SparkSession, model: bytes):
        self.model = spark.sparkContext.broadcast(model)

    def __getstate__(self):
        return {"model": self.model}

    @cached_property
    def processor(self):
        import sentencepiece
        return sentencepiece.SentencePieceProcessor(model_proto=self.model.value)

    @cached_property
    def tokens(self) -> list[bytes]:
        """The bytes of each piece, by id."""
        of = self.processor
        return [bytes([int(of.id_to_piece(i)[3:5], 16)]) if of.is_byte(i) else
                b"" if of.is_control(i) or of.is_unknown(i) else of.id_to_piece(i).replace("▁", " ").encode()
                for i in range(of.get_piece_size())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.processor.encode(texts, num_threads=1)]


def possible_links(a_tokens: list[bytes], b_tokens: list[bytes]) -> np.ndarray:
    """Sorted keys ``b << 32 | a`` of all pairs in which one token is a suffix of the other."""
    def suffixes(longer: list[bytes], others: list[bytes]) -> Iterator[tuple[int, int]]:
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(others):
            ids.setdefault(token, []).append(i)
        for i, token in enumerate(longer):
            for start in range(len(token)):
                for other in ids.get(token[start:], ()):
                    yield i, other

    keys = {b << 32 | a for a, b in suffixes(a_tokens, b_tokens)} | {b << 32 | a for b, a in suffixes(b_tokens, a_tokens)}
    return np.array(sorted(keys), np.int64)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the A tokens and B tokens that end together, for texts laid end to end."""
    starts = np.append(0, text_ends[:-1])
    lanes = -(-(text_ends - starts) // LANE_BYTES)
    first = np.repeat(np.cumsum(lanes) - lanes, lanes)
    lane_starts = np.repeat(starts, lanes) + (np.arange(lanes.sum()) - first) * LANE_BYTES
    a, b = (np.searchsorted(ends, lane_starts, "right") for ends in (a_ends, b_ends))
    a_stop, b_stop = np.append(a[1:], len(a_ends)), np.append(b[1:], len(b_ends))
    a_cut, b_cut = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    going = (a < a_stop) & (b < b_stop)
    while True:
        if not going.all():
            a, b, a_stop, b_stop = a[going], b[going], a_stop[going], b_stop[going]
        if not len(a):
            return np.flatnonzero(a_cut), np.flatnonzero(b_cut)
        a_end, b_end = a_ends[a], b_ends[b]
        together = a_end == b_end
        a_cut[a[together]] = True
        b_cut[b[together]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = (a < a_stop) & (b < b_stop)


@dataclass
class _Side:
    """One tokenizer's tokens of a block of texts, laid end to end."""

    ids: np.ndarray
    counts: np.ndarray  # by text

    def ends(self, lengths: np.ndarray) -> np.ndarray:
        return np.cumsum(lengths[self.ids])


def _side(coded: list[np.ndarray], usable: list[bool]) -> _Side:
    own = [ids if use else ids[:0] for ids, use in zip(coded, usable)]
    return _Side(np.concatenate(own), np.array([len(ids) for ids in own]))


def id_texts(width: int) -> list[str]:
    """Ids below ``width`` after a comma, then after a semicolon, then after a bar."""
    return [f"{mark}{i}" for mark in ",;|" for i in range(width)]


@dataclass(frozen=True)
class Alignment:
    """One text's token ids, how many tokens lie before each cut, and the numbers of its links."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    links: np.ndarray

    def groups(self, parts: list[str]) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``; ``parts`` are the ``id_texts`` of all ids."""
        width = len(parts) // 3
        a_sizes, b_sizes = np.diff(self.a_cuts, prepend=0), np.diff(self.b_cuts, prepend=0)
        a_at = np.arange(len(self.a_ids)) + np.repeat(self.b_cuts - b_sizes, a_sizes)
        b_at = np.arange(len(self.b_ids)) + np.repeat(self.a_cuts, b_sizes)
        codes = np.empty(len(a_at) + len(b_at), np.int64)
        codes[a_at], codes[b_at] = self.a_ids, self.b_ids
        codes[a_at[self.a_cuts - a_sizes]] += width
        codes[b_at[self.b_cuts - b_sizes]] += 2 * width
        return "".join(map(parts.__getitem__, codes.tolist()))[1:]


class Aligner:
    """Aligns blocks of texts; made once per task."""

    def __init__(self, a, b, links: np.ndarray):
        self.a, self.b, self.links = a, b, links
        self.lengths = [np.array([len(t) for t in of.tokens]) for of in (a, b)]

    def align(self, texts: list[bytes | None]) -> Iterator[Alignment]:
        plain = [(text or b"").decode() for text in texts]
        coded = [of.encode(plain) for of in (self.a, self.b)]
        same = lambda of, ids, text: b"".join(map(of.tokens.__getitem__, ids.tolist())) == b" " + text
        usable = [bool(text) and same(self.a, x, text) and same(self.b, y, text)
                  for text, x, y in zip(texts, *coded)]
        a, b = (_side(ids, usable) for ids in coded)
        text_ends = np.cumsum([len(text) + 1 if use else 0 for text, use in zip(texts, usable)])
        a_last, b_last = common_ends(a.ends(self.lengths[0]), b.ends(self.lengths[1]), text_ends)
        links = np.searchsorted(self.links, b.ids[b_last].astype(np.int64) << 32 | a.ids[a_last])
        a_stop, b_stop = np.cumsum(a.counts), np.cumsum(b.counts)
        cuts = np.searchsorted(a_last, a_stop)
        for a0, a1, b0, b1, c0, c1 in zip(a_stop - a.counts, a_stop, b_stop - b.counts, b_stop, np.append(0, cuts[:-1]), cuts):
            yield Alignment(a.ids[a0:a1], b.ids[b0:b1], a_last[c0:c1] + 1 - a0, b_last[c0:c1] + 1 - b0, links[c0:c1])


OUTPUTS = ("a_ids", "b_ids", "a_cuts", "b_cuts", "links")


def align_tokens(docs: DataFrame, a, b, id_col: str = "doc_id", text_col: str = "text",
                 outputs: Sequence[str] = OUTPUTS) -> DataFrame:
    """The tokens of every text by tokenizers ``a`` and ``b``, with cuts and links.

    ``outputs`` may name, each as little-endian unsigned 32-bit numbers: ``a_ids``, ``b_ids``;
    ``a_cuts``, ``b_cuts``: how many tokens lie before each cut; ``links``: for each cut the
    number of its pair of tokens among ``possible_links``. Further: ``n_a``, ``n_b``, the
    numbers of tokens, and ``groups``, the ids of all groups as text (``a1,a2|b1;a3|b2``).
    """
    links = docs.sparkSession.sparkContext.broadcast(possible_links(a.tokens, b.tokens))
    kinds = {name: pa.binary() for name in OUTPUTS} | {"n_a": pa.int64(), "n_b": pa.int64(), "groups": pa.string()}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a, b, links.value)
        parts = id_texts(max(len(a.tokens), len(b.tokens))) if "groups" in outputs else []
        make = {name: lambda own, name=name: getattr(own, name).astype(IDS).tobytes() for name in OUTPUTS}
        make |= {"n_a": lambda own: len(own.a_ids), "n_b": lambda own: len(own.b_ids), "groups": lambda own: own.groups(parts)}
        for batch in batches:
            for at, texts in blocks(batch.column(1)):
                rows = [[make[name](own) for name in outputs] for own in aligner.align(texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *[pa.array(c, kinds[name]) for name, c in zip(outputs, zip(*rows))]],
                    [id_col, *outputs])

    spark_kinds = {pa.binary(): "binary", pa.int64(): "long", pa.string(): "string"}
    schema = docs.select(id_col, *[F.lit(None).cast(spark_kinds[kinds[name]]).alias(name) for name in outputs]).schema
    return docs.select(id_col, text_col).mapInArrow(align, schema)


def with_link_counts(aligned: DataFrame, a, b) -> DataFrame:
    """``aligned`` with ``count_sum`` and ``n_best`` in place of its ``links``.

    A link counts as often as its pair of tokens is linked in all texts. ``count_sum`` adds
    up a text's links; ``n_best`` counts those whose pair is the most frequent one of its B
    token, ties included.
    """
    keys = possible_links(a.tokens, b.tokens)
    kept = stored(aligned, "token-links")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys_of.value), np.int64)
        for batch in batches:
            links = np.frombuffer(b"".join(batch.column(0).to_pylist()), IDS)
            total += np.bincount(links, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["link", "n"])

    context = aligned.sparkSession.sparkContext
    keys_of = context.broadcast(keys)
    counted = (kept.select("links").mapInArrow(count, "link long, n long")
               .groupBy("link").agg(F.sum("n").alias("n")).toArrow())  # at most one row per possible pair
    counts = np.zeros(len(keys), np.int64)
    counts[counted.column("link").to_numpy()] = counted.column("n").to_numpy()
    most = np.zeros(len(b.tokens), np.int64)
    np.maximum.at(most, keys >> 32, counts)
    shared = context.broadcast((counts, counts == most[keys >> 32]))
    others = [c for c in aligned.columns if c != "links"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            links = [np.frombuffer(x, IDS) for x in batch.column(len(others)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([int(counts[x].sum()) for x in links], pa.int64()),
                 pa.array([int(best[x].sum()) for x in links], pa.int64())], [*others, "count_sum", "n_best"])

    schema = kept.select(*others, F.lit(0).cast("long").alias("count_sum"), F.lit(0).cast("long").alias("n_best")).schema
    return kept.select(*others, "links").mapInArrow(look_up, schema)
