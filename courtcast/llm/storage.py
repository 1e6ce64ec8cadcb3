"""Intermediate tables of the text operators, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtcast.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    What follows starts from the files, so a lost executor costs no earlier stage.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
