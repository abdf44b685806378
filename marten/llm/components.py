"""Connected components of a graph that is held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marten.plans.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones. The number of steps grows with the logarithm of the longest
    chain, and links never multiply. Null ends and links of a node to itself are left out.
    """
    links, before = saved(links.select("a", "b").dropna().where("a <> b").distinct(), "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        raised = both.where("b > a").join(least, "a").select("b", "m").where("b <> m").distinct()
        down = raised.select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
        before = now
