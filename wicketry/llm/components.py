"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketry.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (bigint columns ``a``, ``b``).

    ``component`` is one of the component's nodes.  Each round, every node joins
    the neighbour that comes first in an order drawn anew for the round, and
    the graph shrinks to the nodes that were joined; at least the local leaders
    stay, so the rounds grow with the logarithm of the largest component.  All
    steps are sums by key and equi-joins, so a hub with very many edges is
    reduced before the shuffle and split in the joins.
    """
    left = cut_lineage(edges.where("a <> b").select("a", "b").distinct())
    steps = []
    while not left.isEmpty():
        order = F.xxhash64("other", F.lit(len(steps)))
        both = left.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            left.select(F.col("b").alias("node"), F.col("a").alias("other")))
        first = both.groupBy("node").agg(F.min(F.struct(order.alias("rank"), "other")).alias("first"))
        own = F.struct(F.xxhash64("node", F.lit(len(steps))).alias("rank"), F.col("node").alias("other"))
        joined = cut_lineage(first.select("node", F.least("first", own)["other"].alias("joined")))
        steps.append(joined)
        to_a = joined.select(F.col("node").alias("a"), F.col("joined").alias("new_a"))
        to_b = joined.select(F.col("node").alias("b"), F.col("joined").alias("new_b"))
        left = cut_lineage(left.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
                           .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                           .distinct())
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0].select("node", F.col("joined").alias("component"))
    for later in steps[1:]:
        step = later.select(F.col("node").alias("component"), "joined")
        found = found.join(step, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))
    return found
