"""Connected components of a graph, kept in Spark tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.frames import stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a and b, long), where
    root is the smallest node that can be reached.

    Each round hangs the neighbours of a node below its smallest neighbour,
    first those larger than the node, then the rest, until every component is
    a star around its root.  Rounds grow with the logarithm of the graph.  Each
    is written to the shared job folder, so a lost executor costs one round.
    """
    links = stored(spark, edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _digest(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        links = _hang(both, "b > a").distinct()
        links = stored(spark, _hang(links, "b < a").distinct(), "links")
        before, state = state, _digest(links)
        if before == state:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def _hang(links: DataFrame, which: str) -> DataFrame:
    """Links (larger, smaller) from the chosen neighbours of each node, and the node, to the smallest of them all."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = links.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a != b")


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
