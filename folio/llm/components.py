"""Connected components of large graphs by alternating star steps.

Each round replaces a node's links by links to its smallest neighbour, first for its larger
neighbours and then for its smaller ones. The graph keeps its components and never more
links than before, and ends as one star for each component after a number of rounds that
grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import cut


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with ``m``, the smallest of u and its v. The groups are aggregated and joined, so a node with very many links isn't one task's work."""
    smallest = links.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("m"))
    return links.join(smallest, "u")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that a row of ``links`` names. Links with a null are ignored."""
    pairs = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    nodes = cut(pairs.select("u").union(pairs.select("v")).distinct())
    now = cut(pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        both = now.union(now.select("v", "u"))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = cut(large.where("u <> v").distinct())
        small = _to_smallest(down)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        now = cut(small.where("u <> v").distinct())
        before, state = state, now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
    return nodes.join(now, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))
