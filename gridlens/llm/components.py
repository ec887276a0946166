"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for all nodes of ``links`` (a, b).

    The graph is contracted round by round. Every node joins the one among itself and its neighbours with the
    smallest hash, and follows that node's choice twice; then only links between different groups remain.
    As hashes are random, chains stay short and the rows at least halve in most rounds, so all rounds
    together cost about as much as the first. A node with very many links is pre-aggregated before the
    shuffle. Loops and repeated links do no harm.
    """
    nodes = stored(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("group", F.col("node")))
    edges = stored(links.where("a != b").select("a", "b").union(links.where("a != b").select("b", "a")).distinct())
    while not edges.isEmpty():
        ranked = F.struct(F.xxhash64("b").alias("hash"), F.col("b").alias("id"))
        own = F.struct(F.xxhash64("a").alias("hash"), F.col("a").alias("id"))
        choice = stored(edges.groupBy("a").agg(F.min(ranked).alias("best")).select("a", F.least(own, "best")["id"].alias("to")))
        for _ in range(2):
            onward = choice.select(F.col("a").alias("to"), F.col("to").alias("further"))
            choice = stored(choice.join(onward, "to").select("a", F.col("further").alias("to")))
        nodes = stored(nodes.join(choice.withColumnRenamed("a", "group"), "group", "left").select("node", F.coalesce("to", "group").alias("group")))
        other = choice.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        edges = stored(edges.join(choice, "a").join(other, "b").where("to != b_to").select(F.col("to").alias("a"), F.col("b_to").alias("b")).distinct())
    smallest = nodes.groupBy("group").agg(F.min("node").alias("component"))
    return stored(nodes.join(smallest, "group").select("node", "component"))
