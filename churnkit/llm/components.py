"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.common import pinned


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the edges (``a``, ``b``) to the smallest node it can reach.

    Returns ``node`` and ``root`` for all nodes but the roots themselves.
    Each round first ties a node's larger neighbours, then its smaller ones,
    to its smallest neighbour (alternating stars), until nothing changes.
    The number of edges never grows, and rounds are few even for long chains.
    """
    links = pinned(edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if seen == state or not seen[0]:
            return links
        state = seen
        both = links.select("node", F.col("root").alias("near")).union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        links = both.join(least, "node").where("near > node") \
            .select(F.col("near").alias("node"), F.least("node", "least").alias("root")).distinct()
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        links = least.select("node", F.col("least").alias("root")).union(
            links.join(least, "node").where("root <> least").select("root", "least"))
        links = pinned(links.distinct())
