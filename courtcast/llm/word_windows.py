"""Hashes of word sequences, computed for a block of texts at a time.

Words are runs of bytes other than space and the control characters 9 to 13. All hashes
are 64 bits wide and depend on the words alone, not on the white space between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # a block's hashes take many times its size
_BREAK = np.zeros(256, bool)
_BREAK[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_random = np.random.default_rng(20240229)
_OF_BYTE = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ (values >> np.uint64(32))


_powers = {}


def _powers_of(base: np.uint64, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:count]


def _ranges_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair, from one running sum."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers_of(_INVERSE, len(values) + 1)[starts])


@dataclass(frozen=True)
class Words:
    """The words of a block of texts, in order.

    ``starts``, ``ends``: byte offsets in ``data``; ``first[i]`` to ``first[i + 1]`` are the
    numbers of the words of text i; ``hashes``: one per word.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` words from each word on, over the ends of texts too."""
        count = max(len(self.hashes) - width + 1, 0)
        start = np.arange(count)
        return _ranges_hash(self.hashes, start, start + width)

    def whole(self, text: int) -> np.ndarray:
        """The hash of all words of a text, as an array of one."""
        own = self.hashes[self.first[text]:self.first[text + 1]]
        return _ranges_hash(own, np.array([0]), np.array([len(own)]))


def words_of(texts: list[bytes | None], fold_case: bool = False) -> Words:
    data = b"\n".join([b"", *[t or b"" for t in texts], b""])
    codes = np.frombuffer(data, np.uint8)
    gap = _BREAK[codes]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    at = np.cumsum([1] + [len(t or b"") + 1 for t in texts])
    hashes = _ranges_hash(_OF_BYTE[_LOWER[codes] if fold_case else codes], starts, ends)
    return Words(data, starts, ends, np.searchsorted(starts, at), hashes)


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes | None]]]:
    """(number of the first text, texts as UTF-8 bytes) in runs of about ``most`` bytes."""
    first, size, block = 0, 0, []
    for i, text in enumerate(texts.cast(pa.binary())):
        block.append(text.as_py())
        size += len(block[-1] or b"")
        if size >= most or i == len(texts) - 1:
            yield first, block
            first, size, block = i + 1, 0, []
