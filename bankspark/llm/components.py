"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankspark.llm.frames import materialise


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("parent", "child")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(least.hint("merge"), "node")
            .select(F.col("other").alias("child"), F.least("least", "node").alias("parent")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("child").agg(F.min("parent").alias("least"))
    moved = (links.join(least.hint("merge"), "child").where("parent > least")
             .select(F.col("parent").alias("child"), F.col("least").alias("parent")))
    return moved.union(least.select("child", "least")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that has a link; ``component`` is the smallest node of its group.

    ``links`` has two columns of longs. Large-star and small-star steps alternate
    until nothing moves. Each round's links are written to the shared checkpoint
    folder; only their count and checksum reach the driver. The joins are merge
    joins: compressed links look small, and a broadcast would pass through the driver.
    """
    a, b = links.columns
    now = materialise(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct(), "components")
    before = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first()
        if state == before or not state[0]:
            break
        before, now = state, materialise(_small_star(_large_star(now)), "components")
    roots = now.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    return roots.union(now.select("parent", "parent").distinct())
