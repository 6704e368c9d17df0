"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.storage import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to its smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
    return (both.where("low > high").join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect the smaller neighbours of every node, and the node, to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").where("low != least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for linked nodes.

    ``links`` has the node columns ``a`` and ``b``. Nodes that are the smallest of their
    component or have no link have no row. Rounds of star contractions run until no edge
    changes; their number grows with the logarithm of the longest path.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "edges")
    state = None
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_000_007)).first())
        if now == state or not now[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
        edges = written(_small_star(_large_star(edges)), "edges")
