"""Fast encoding of texts with a broadcast rank table, one encoder per process."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import tiktoken

from courtcast.llm.byte_bpe import SPLIT_PATTERN, TextCodec

_encoders: dict[tuple[int, int], Callable[[str], np.ndarray]] = {}  # the latest one of this process


def _encoder(ranks: dict[bytes, int], special: dict[str, int]) -> Callable[[str], np.ndarray]:
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    known = frozenset(special)
    spelled = re.compile(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True)))})") if special else None
    slow: list[TextCodec] = []

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special=known, disallowed_special=frozenset())
        except ValueError:  # the split pattern gives up on very long runs of white space
            slow.extend([] if slow else [TextCodec(ranks)])
            parts = spelled.split(text) if spelled else [text]
            return np.concatenate([[special[part]] if part in special else np.frombuffer(slow[0].encode([part])[0], "<u4")
                                   for part in parts]).astype(np.uint32)

    return encode


def rank_encoder(ranks, special_tokens: dict[str, int] | None = None) -> Callable[[str], np.ndarray]:
    """The encoder of a broadcast rank table, kept from one task of a process to the next.

    A text that spells out one of ``special_tokens`` gets that token's id there; without any,
    all text is ordinary text.
    """
    special = special_tokens or {}
    key = hash(frozenset(ranks.value.items())), hash(frozenset(special.items()))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = _encoder(ranks.value, special)
    return _encoders[key]
