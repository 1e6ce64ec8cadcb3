"""Comparison of player names that are written in different ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SUFFIXES = {"jr", "sr", "ii", "iii", "iv"}


def fold_name(name: str | None) -> str:
    """``name`` without case, accents, spacing, punctuation and generation suffix; null gives an empty text."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", name or "") if not unicodedata.category(c).startswith("M"))
    words = plain.lower().split()
    if len(words) > 1 and words[-1].removesuffix(".") in SUFFIXES:
        words.pop()
    return "".join(c for c in "".join(words) if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


@F.pandas_udf(StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """``fold_name`` of a column; each distinct name of a batch is folded once."""
    folded = {name: fold_name(name) for name in names.dropna().unique()}
    return names.map(lambda name: folded.get(name, ""))
