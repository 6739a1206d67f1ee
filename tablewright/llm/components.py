"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import keep
from tablewright.operators.joins import BROADCAST_MAX_BYTES, measured_size


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Per node ``u``, the smallest of itself and its neighbours, over links in both directions."""
    both = links.select("a", "b").union(links.select("b", "a")).toDF("u", "v")
    least = keep(both.groupBy("u").agg(F.min("v").alias("m"))
                 .select("u", F.least("u", "m").alias("m")), "component-minima")
    if measured_size(least)[1] <= BROADCAST_MAX_BYTES:
        least = F.broadcast(least)
    return both.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); root is the component's smallest node.

    Alternates the two star operations: every node first hands its larger neighbours, then
    its smaller ones, to the smallest node it knows.  The links shrink to one star per
    component in a number of turns that grows with the logarithm of the longest path.  Only a
    count and a checksum per turn reach the driver.  Links may repeat and may join a node to
    itself; a node with such a link alone is its own root.  No links give no rows.
    """
    selves = links.where("a = b").select(F.col("a").alias("node"))
    links = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct(),
                 "component-links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            break
        seen = state
        large = (_smallest_neighbour(links).where("v > u")
                 .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        large = keep(large, "component-links")
        small = _smallest_neighbour_below(large)
        links = keep(small, "component-links")
    members = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root"))
    alone = selves.select("node", F.col("node").alias("root"))
    return members.union(roots).union(alone).groupBy("node").agg(F.min("root").alias("root"))


def _smallest_neighbour_below(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (links have a > b)."""
    least = keep(links.groupBy("a").agg(F.min("b").alias("m")), "component-minima")
    side = F.broadcast(least) if measured_size(least)[1] <= BROADCAST_MAX_BYTES else least
    moved = links.join(side, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
