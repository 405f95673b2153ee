"""Connected components as iterated DataFrame joins.

The edges are rewritten by alternating large-star and small-star steps until
every node points at the smallest node of its component. That takes a number
of rounds that grows with the logarithm of the component size, not with the
length of its longest chain. Each round is written to the shared checkpoint
folder, so the plan never grows and a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import materialize


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that is linked to a smaller one;
    component is the smallest node id reachable, which has no row itself. Edges have no direction; NULL
    ends, loops and repeated edges change nothing."""
    links = materialize(
        edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("parent"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") > F.col("parent")))
        .distinct(), "links")
    before = None
    while True:
        links = materialize(_small_star(_large_star(links)), "links")
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "parent").cast("decimal(20,0)"))).first()
        if after == before or after[0] == 0:
            return links.select("node", F.col("parent").alias("component"))
        before = after


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    both = links.union(links.select("parent", "node"))
    least = (both.groupBy("node").agg(F.min("parent").alias("least"))
             .select("node", F.least("node", "least").alias("least")))
    return (both.join(least, "node").where(F.col("parent") > F.col("node"))
            .select(F.col("parent").alias("node"), F.col("least").alias("parent")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("parent").alias("least"))
    moved = (links.join(least, "node").where(F.col("parent") != F.col("least"))
             .select(F.col("parent").alias("node"), F.col("least").alias("parent")))
    return least.select("node", F.col("least").alias("parent")).union(moved).distinct()


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component) of left nodes (e.g. patients) linked through shared
    right-hand values (e.g. MRNs); component is the smallest ``left`` id.

    Each right value links its left nodes to the smallest of them. Left nodes
    that share no right value are singletons and are not returned."""
    pairs = edges.select(left, right).where(F.col(right).isNotNull())
    hubs = pairs.groupBy(right).agg(F.min(left).alias("_hub"), F.max(left).alias("_last"))
    stars = pairs.join(hubs.where(F.col("_hub") < F.col("_last")), right).select(left, "_hub")
    found = connected_components(stars, left, "_hub")
    smallest = found.select("component", "component").distinct()
    return found.union(smallest).withColumnRenamed("node", left)
