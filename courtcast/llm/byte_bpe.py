"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a piece of text the encoder stores its last token. That token is
unique: of all tokens that end there, only one is compatible with the last token of the
prefix before it. So a piece is encoded left to right in one pass, more text can be
appended without starting over, and after an edit only what follows it is done again.

Texts are first cut by a split pattern; each piece is encoded separately, and pieces seen
before are looked up. A null or empty text has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space before a character that is no white space always starts a new piece, so texts
# can be cut there before the split pattern is applied.
_CUT = regex.compile(r" (?=\S)")
_SPACE_RUN = regex.compile(r" (?!\S)")
BLOCK_CHARS = 1 << 20
MOST_REMEMBERED = 400_000


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes to rank from lines of a rank file: base64 token, space, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PieceEncoder:
    """BPE of single pieces; ``last_tokens`` exposes the prefix table for appends and edits."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._compatible: dict[int, bool] = {}

    def merged(self, piece: bytes) -> list[int]:
        """BPE by definition: merge the lowest-ranked neighbours until none can be merged."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE keeps the two tokens as they are when they meet."""
        known = self._compatible.get(left << 32 | right)
        if known is None:
            if len(self._compatible) > 4 * MOST_REMEMBERED:
                self._compatible.clear()
            known = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
            self._compatible[left << 32 | right] = known
        return known

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each non-empty prefix of ``piece``.

        ``known`` may hold the table of a prefix of ``piece``; it is continued.
        """
        last = list(known or [])
        rank_of, known_pairs = self.ranks.get, self._compatible.get
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = rank_of(piece[start:end])
                if token is None:
                    continue
                if start == 0:
                    break
                fits = known_pairs(last[start - 1] << 32 | token)
                if fits or fits is None and self.compatible(last[start - 1], token):
                    break
            if token is None:
                raise ValueError(f"no token ends byte {end} of {piece[:80]!r}")
            last.append(token)
        return last

    def ids(self, piece: bytes, last: list[int]) -> list[int]:
        """Token ids of ``piece``, read backwards from its table of last tokens."""
        out, end = [], len(piece)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.ids(piece, self.last_tokens(piece))

    def edited(self, piece: bytes, last: list[int], at: int, removed: int, added: bytes) -> tuple[bytes, list[int]]:
        """The piece and its table after replacing ``removed`` bytes at ``at`` by ``added``."""
        new = piece[:at] + added + piece[at + removed:]
        return new, self.last_tokens(new, last[:at])


class TextCodec:
    """Encodes whole texts to little-endian unsigned 32-bit ids, and decodes them.

    Texts are encoded in blocks: the pieces that a block has and no earlier one had are
    sorted, so that each continues the prefix table of the one before it.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pieces = PieceEncoder(ranks)
        self.split = regex.compile(pattern).findall
        self.vocabulary = [self.pieces.tokens.get(i, b"") for i in range(max(ranks.values()) + 1)]
        self._after_space: dict[str, bytes] = {}  # ids of " " + part
        self._seen: dict[str, bytes] = {}  # ids of pieces

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text."""
        out, block, size = [], [], 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                out += self._encode_block(block)
                block, size = [], 0
        return out + self._encode_block(block)

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))

    def _encode_block(self, texts: list[str]) -> list[bytes]:
        cut = [_parts(text) for text in texts]
        starts = [parts.pop(0) for parts in cut]
        new = set().union(*cut).difference(self._after_space)
        if len(self._after_space) + len(new) > MOST_REMEMBERED:
            self._after_space.clear()
            new = set().union(*cut)
        pieces = {part: self.split(" " + part) for part in new}
        first = [self.split(start) for start in starts]
        self._learn(set().union(*pieces.values(), *first))
        for part, own in pieces.items():
            self._after_space[part] = self._ids(own)
        known = self._after_space.__getitem__
        return [self._ids(own) + b"".join(map(known, parts)) for own, parts in zip(first, cut)]

    def _ids(self, pieces: list[str]) -> bytes:
        return b"".join(map(self._seen.__getitem__, pieces))

    def _learn(self, pieces: set[str]) -> None:
        new = pieces.difference(self._seen)
        if len(self._seen) + len(new) > MOST_REMEMBERED:
            self._seen.clear()
            new = pieces
        before, last = b"", []
        for piece in sorted(new):
            coded = piece.encode("utf-8")
            whole = self.pieces.ranks.get(coded)
            if whole is not None:
                self._seen[piece] = pack("<I", whole)
                continue
            shared = 0
            for a, b in zip(before, coded):
                if a != b:
                    break
                shared += 1
            before, last = coded, self.pieces.last_tokens(coded, last[:shared])
            ids = self.pieces.ids(coded, last)
            self._seen[piece] = pack(f"<{len(ids)}I", *ids)


def _parts(text: str) -> list[str]:
    """The text before the first cut, then what follows the space at each cut."""
    if _SPACE_RUN.search(text):
        return _CUT.split(text)
    return text.split(" ")


class SharedRanks:
    """A rank table sent to every task once, with one codec per process that uses it."""

    _codecs: dict[str, TextCodec] = {}

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self.key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
        self.ranks = spark.sparkContext.broadcast(ranks)

    def codec(self) -> TextCodec:
        """The process's codec; it keeps what it has learnt from one task to the next."""
        if self.key not in self._codecs:
            self._codecs[self.key] = TextCodec(self.ranks.value)
        return self._codecs[self.key]


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about a block, by the size of the last column."""
    ends = np.cumsum(pc.binary_length(batch.column(batch.num_columns - 1)).fill_null(0).to_numpy(), dtype=np.int64)
    starts = [0, *(np.flatnonzero(np.diff(ends // BLOCK_CHARS)) + 1).tolist()]
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def _with_column(df: DataFrame, name: str, kind: str, source: str, function) -> DataFrame:
    """``df`` without ``source``, with a column made from it by ``function(values)``."""
    others = [c for c in df.columns if c != source]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _runs(batch):  # only one run's texts and ids are held as Python values
                made = pa.array(function(run.column(len(others)).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([*run.columns[:-1], made], [*others, name])

    schema = df.select(*others, F.lit(None).cast(kind).alias(name)).schema
    return df.select(*others, source).mapInArrow(add, schema)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Id and ``ids`` of every text: binary, little-endian unsigned 32-bit token ids."""
    shared = SharedRanks(docs.sparkSession, ranks)
    return _with_column(docs.select(id_col, text_col), "ids", "binary", text_col,
                        lambda texts: shared.codec().encode(texts))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """``encoded`` with one more column, ``decoded``: the bytes that its ids stand for."""
    shared = SharedRanks(encoded.sparkSession, ranks)
    return _with_column(encoded.withColumn("__ids", F.col(ids_col)), "decoded", "binary", "__ids",
                        lambda ids: list(map(shared.codec().decode, ids)))
