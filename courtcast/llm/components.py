"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.storage import stored


def _follow(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``column`` replaced by its parent where it has one."""
    step = parents.select(F.col("node").alias("__node"), F.col("parent").alias("__parent"))
    return (rows.join(step, F.col(column) == F.col("__node"), "left")
            .withColumn(column, F.coalesce("__parent", column)).drop("__node", "__parent"))


def _edges(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for links (a, b).

    In each step every node takes its smallest neighbour as parent, chains of parents are
    shortened, and links are redrawn between parents, until none is left. Only nodes that
    have links appear.
    """
    edges = stored(_edges(links), "links")
    labels = stored(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .withColumn("component", F.col("node")), "component-labels")
    while not edges.isEmpty():
        parents = stored(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent")), "parents")
        for _ in range(2):
            parents = stored(_follow(parents, "parent", parents), "parents")
        labels = stored(_follow(labels, "component", parents), "component-labels")
        edges = stored(_edges(_follow(_follow(edges, "a", parents), "b", parents)), "links")
    return labels
