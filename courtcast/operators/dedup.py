"""Keeping one version of each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per ``key``: the first by ``order`` (list each column's direction).

    Written as ``row_number() = 1`` so the planner adds a partial group limit before
    the shuffle: repeated versions are dropped map-side and only one row per key
    and map task crosses the network.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1).drop("_version_rank")
