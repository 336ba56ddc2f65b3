"""Connected components of graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyops.llm.store import stage


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one smaller node that itself hangs on none."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("parents"), F.lit(0).alias("children")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    loose = (ends.groupBy("id").agg(F.sum("parents").alias("parents"), F.max("children").alias("children"))
             .where("parents > 1 or parents = 1 and children = 1"))
    return loose.agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """The smallest id each node can reach: ``id``, ``component`` for every id in ``links`` (``a``, ``b``).

    Every node hands its larger neighbours, then its smaller ones, to the
    smallest that it knows, until each hangs on its component's smallest id.
    The number of passes grows with the logarithm of the longest path.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct(), "links")
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        # Written first, so that a node with very many links is split among tasks in the join.
        least = stage(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "links")
        hung = stage(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .distinct(), "links")
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = stage(hung.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
                      .union(low).distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
