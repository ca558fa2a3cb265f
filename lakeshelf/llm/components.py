"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.common import stored


def _to_least_neighbour(edges: DataFrame, near: str, far: str) -> DataFrame:
    """Link every ``far`` end to the least node among ``near`` and its neighbours there."""
    least = edges.groupBy(near).agg(F.min(far).alias("least"))
    linked = edges.join(least, near).select(F.col(far).alias("a"), F.least("least", near).alias("b"))
    return linked.unionByName(least.select(F.col(near).alias("a"), F.least("least", near).alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and root (the component's least node) for every linked node but the roots.

    ``edges`` has columns a and b of one type, in any direction and number.
    Large-star and small-star steps alternate until every node hangs directly
    on its root; the number of steps grows with the logarithm of the longest
    chain.  A node with very many neighbours is joined to one aggregated row,
    a join whose large partitions adaptive execution splits.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-edges")
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct())
        small = _to_least_neighbour(large, "a", "b")
        edges = stored(small.where("a <> b").distinct(), "component-edges")
