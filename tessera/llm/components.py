"""Connected groups of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


#: Links up to which the least neighbours of all nodes (16 bytes each) are sent to every task instead of being joined by shuffling.
BROADCAST_LINKS = 1_000_000


def _hang_on_least(edges: DataFrame, larger_only: bool, small: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them and itself; links may repeat."""
    if larger_only:
        edges = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    nearest = least.withColumn("least", F.least("least", "high"))
    met = edges.join(F.broadcast(nearest) if small else nearest, "high")
    if larger_only:
        return met.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return met.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
        least.select("high", F.col("least").alias("low")))


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the least node it is connected to, for every node with a link.

    Rounds of star contraction: larger neighbours, then smaller ones, are hung on the least
    node in reach until nothing moves, which takes a number of rounds that grows with the
    logarithm of the longest path. Links to oneself and nulls are ignored.
    """
    edges = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now == mark or not now[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
        mark, small = now, now[0] <= BROADCAST_LINKS
        met = _hang_on_least(edges, True, small)
        edges = stored(_hang_on_least(met if small else met.distinct(), False, small).distinct(), "links")
