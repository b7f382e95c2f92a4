"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of its component, for every node of ``edges`` (columns ``a, b``).

    Alternates two steps until nothing changes: every node hangs its larger neighbours on its
    smallest one (large star), then its smaller neighbours (small star).  What remains is one
    star for each component, after about log2 of the longest path rounds.  Each step is a
    partial minimum for each node and one equi-join, so a node with very many links is neither
    gathered nor held in one task.  Rounds are cut by written tables.  Returns ``node, root``;
    links of a node to itself are ignored, and no edges give no rows.
    """
    spark = edges.sparkSession
    links = cut_lineage(spark, edges.filter("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), "links")
    state = None
    while True:
        links = cut_lineage(spark, small_star(large_star(links)), "links")
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        state = new


def large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a as node", "least(a, low) as low")
    return both.filter("b > a").join(least, F.col("a") == F.col("node")).selectExpr("b as a", "low as b").distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; links run from a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
    moved = links.join(least, F.col("a") == F.col("node")).filter("b <> low").selectExpr("b as a", "low as b")
    return moved.union(least.select("node", "low")).distinct()
