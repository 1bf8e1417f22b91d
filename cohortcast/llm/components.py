"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_members(links: DataFrame) -> DataFrame:
    """For every node of the links (a, b): node and component, the smallest node it can reach.

    Large-star and small-star steps alternate until all nodes hang on their component's smallest
    member, which takes about log(n) rounds even for long chains. Each round is written to the
    checkpoint folder.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where(F.col("high") != F.col("low")).distinct().checkpoint()
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where(F.col("near") > F.col("node")).join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        parent = large.groupBy("high").agg(F.min("low").alias("parent"))
        small = large.join(parent, "high").select(F.explode(F.array(F.struct("high", F.col("parent").alias("low")), F.struct(F.col("low").alias("high"), F.col("parent").alias("low")))).alias("e")).select("e.*")
        new = small.where(F.col("high") != F.col("low")).distinct().checkpoint()
        if new.count() == edges.count() and new.exceptAll(edges).isEmpty():
            break
        edges = new
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
