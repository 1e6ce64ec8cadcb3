"""Exact 1-based ordinals without sending a whole group to one task.

A window ``row_number()`` over ``partitionBy(g)`` puts every row of group g in
one task, and over no partition at all puts the whole table in one task. Here
rows are range-partitioned and sorted on (group, order), so a group may span
many tasks. Each task's rows get consecutive ids (monotonically_increasing_id
counts up within a partition); a small table of per-(task, group) counts and
first ids, whose size is tasks × groups, gives every slice its offset, and the
ordinal is offset + position within the slice. The sorted rows are written once and both
reads start from that table: two range shuffles of the same rows may cut them differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.session import scratch_path


def ordinal_within(df: DataFrame, group: list[str], order: list[Column], name: str = "ordinal",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group by ``order``.

    ``order`` must be a total order within each group (ties get arbitrary but
    distinct ordinals).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    path = scratch_path(spark, "ranked")
    ranged.withColumn("_task", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()).write.parquet(path)
    tagged = spark.read.parquet(path)
    slices = tagged.groupBy("_task", *group).agg(F.min("_row").alias("_first"),
                                                  F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = tagged.join(F.broadcast(offsets.select("_task", *group, "_first", "_offset")),
                         ["_task", *group])
    return joined.withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int")).drop(
        "_task", "_row", "_first", "_offset")
