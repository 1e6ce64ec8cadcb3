"""Join helpers that broadcast only sides whose size never grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_dimension(df: DataFrame) -> DataFrame:
    """Mark a dimension whose size never grows with the data (teams, markets)."""
    return F.broadcast(df)
