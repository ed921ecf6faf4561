"""Connected components of a distributed set of links.

Alternating large-star and small-star steps, each an aggregate and a join: every node's larger
neighbours, then its smaller ones, are linked to the smallest node it knows.  Stars of any size stay
spread over the cluster, and the number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.common import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Expects a > b in every row."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links``: ``root`` is the smallest node reachable from it.

    ``links`` has two BIGINT columns; direction, repeats and self-links do not matter.  No links give
    no rows.
    """
    a, b = links.columns
    links = checkpointed(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    measure = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    state = links.agg(*measure).first()
    while state[0]:
        links = checkpointed(_small_star(_large_star(links).distinct()).distinct())
        now = links.agg(*measure).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
