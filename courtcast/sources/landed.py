"""Scans of the landed tables, each with its declared schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast import schemas


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    schema = schemas.LANDED[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Landed:
    """Lazy handles on one folder of landed tables.

    Each property is a scan plan, not data; Catalyst prunes columns and pushes
    filters into the parquet reader for whatever the caller selects.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.data_dir, name)

    @cached_property
    def teams(self) -> DataFrame:
        return self._read("teams")

    @cached_property
    def markets(self) -> DataFrame:
        return self._read("markets")

    @cached_property
    def player_totals(self) -> DataFrame:
        return self._read("player_totals")

    @cached_property
    def box_scores(self) -> DataFrame:
        return self._read("box_scores")

    @cached_property
    def odds_pages(self) -> DataFrame:
        return self._read("odds_pages")

    @cached_property
    def line_snapshots(self) -> DataFrame:
        return self._read("line_snapshots")


def drop_columns_matching(df: DataFrame, fragments=("RANK", "PCT")) -> DataFrame:
    """Drop every column whose name contains one of ``fragments`` (case-sensitive)."""
    doomed = [c for c in df.columns if any(f in c for f in fragments)]
    return df.drop(*doomed)
