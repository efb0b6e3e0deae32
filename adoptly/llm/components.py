"""Connected components of a large edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoptly.session import checkpoint


def _with_minimum(pairs: DataFrame) -> DataFrame:
    """Add to each (node, neighbour) the node's least neighbour, or itself if that is smaller.

    The minimum is a grouped aggregate with map-side combining and joined
    back, so a node with a large share of the edges is never one task's group.
    """
    least = pairs.groupBy("node").agg(F.min("neighbour").alias("least"))
    return pairs.join(least.select("node", F.least("node", "least").alias("least")), "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (src, dst: long).

    Returns (node, component) with the smallest node id of the component, for
    every node that has an edge except that smallest one. Self-loops, repeated edges and
    null ends are ignored; no edges give no rows. Each round hooks neighbours
    to their least common neighbour and is cut from its lineage by a reliable
    checkpoint; the number of rounds grows with the logarithm of the longest path.
    """
    stars = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("neighbour")).distinct()
    stars = checkpoint(stars)
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
        large = (_with_minimum(both).where("neighbour > node")
                 .select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour")).distinct())
        small = _with_minimum(large)
        stars = checkpoint(
            small.select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
            .unionByName(small.select("node", F.col("least").alias("neighbour")))
            .where("node <> neighbour").distinct())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "neighbour").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.select("node", F.col("neighbour").alias("component"))
        seen = state
