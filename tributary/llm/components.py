"""Connected components of a large graph with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.texts import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``; the root is the smallest node.

    Alternates two steps until nothing changes: link every larger neighbour to
    a node's smallest neighbour, then every smaller one.  Each step is a minimum
    by key and a join, so a node with very many neighbours combines partially
    and splits as a skewed join.
    """
    def down(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = saved(down(edges).distinct())
    before = state(links)
    while before[0]:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(least, "a").where("b > a") \
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        larger = down(larger)
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = saved(down(larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                           .unionAll(low.select("a", F.col("low").alias("b")))).distinct())
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
