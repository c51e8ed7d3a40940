"""Connected components of an edge table, without bringing edges to one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewscope.session import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each vertex of ``edges(u, v)`` with its lowest neighbour, or itself if that is lower."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges(u, v)`` with the lowest vertex it can reach: (u, low).

    Each pass ties the higher neighbours of every vertex to its lowest one, then
    the lower ones too, until nothing changes; the passes grow with the logarithm
    of the longest chain.  Only one number per pass reaches the driver.
    """
    edges = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        higher = both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        higher = higher.where("u <> v").distinct()
        lower = higher.join(_lowest(higher), "u")
        lower = lower.select(F.col("v").alias("u"), F.col("low").alias("v")).union(lower.select("u", F.col("low").alias("v")))
        edges = stored(lower.where("u <> v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.withColumnRenamed("v", "low").union(edges.select(F.col("v").alias("u"), F.col("v").alias("low")).distinct())
        before = now


def extended(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The labels ``groups(u, low)`` after adding ``links(u, v)``; only links between groups count, once each."""
    label = [groups.select(F.col("u").alias(c), F.col("low").alias(f"of_{c}")) for c in ("u", "v")]
    between = links.join(label[0], "u", "left").join(label[1], "v", "left")
    upper = components(between.select(F.coalesce("of_u", "u").alias("u"), F.coalesce("of_v", "v").alias("v")))
    every = groups.union(upper.select("u", F.col("u").alias("low"))).distinct()
    return stored(every.join(upper.select(F.col("u").alias("low"), F.col("low").alias("lower")), "low", "left").select("u", F.coalesce("lower", "low").alias("low")), "groups")
