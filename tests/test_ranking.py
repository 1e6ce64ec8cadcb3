"""Distributed ordinals equal a window row_number, whatever the partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtcast.operators.ranking import ordinal_within


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_ordinal_matches_row_number(spark, parts):
    df = spark.range(2000).select(
        (F.col("id") % 3).cast("string").alias("g"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.rand(1)).alias("v"),
        F.col("id").alias("tie"))
    got = ordinal_within(df.repartition(5), ["g"], [F.col("v").asc_nulls_last(), F.col("tie").asc()],
                         partitions=parts)
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last(), F.col("tie").asc())
    want = df.withColumn("ordinal", F.row_number().over(w))
    assert got.select("g", "tie", "ordinal").exceptAll(want.select("g", "tie", "ordinal")).count() == 0
    assert got.count() == 2000


def test_ranks_have_no_gaps_with_payload_columns(spark):
    """Columns that only one side needs must not change how rows are cut into tasks."""
    df = spark.range(20000).select((F.col("id") % 3).cast("string").alias("g"), F.rand(3).alias("v"),
                                   F.sha2(F.col("id").cast("string"), 256).alias("payload"),
                                   F.rand(4).alias("other")).repartition(7)
    ranks = ordinal_within(df, ["g"], [F.col("v").asc()], partitions=8).groupBy("g").agg(
        F.min("ordinal").alias("low"), F.max("ordinal").alias("high"),
        F.count_distinct("ordinal").alias("distinct"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r.low == 1 and r.high == r.distinct == r.n for r in ranks)
