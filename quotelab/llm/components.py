"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.session import cut_lineage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node.

    Each round connects the larger neighbours of every node to its smallest
    neighbour, then the smaller ones likewise, until only stars are left. That
    takes about log(n) rounds, and a node with very many links is only counted
    through partial minima. Nodes that occur in no link between two different nodes
    aren't returned. Each round is written to the shared checkpoint folder.
    """
    pairs = cut_lineage(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where("high > low")
        .distinct()
    )
    before = None
    while (state := _state(pairs)) != before:
        before = state
        # large star: each node's larger neighbours move to its smallest neighbour
        ends = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            pairs.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        smallest = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        pairs = (
            ends.where("other > node")
            .join(smallest, "node")
            .select(F.col("other").alias("high"), F.col("root").alias("low"))
            .distinct()
        )
        # small star: each node and its smaller neighbours move to the smallest of them
        smallest = pairs.groupBy("high").agg(F.min("low").alias("root"))
        moved = (
            pairs.join(smallest, "high")
            .where("low > root")
            .select(F.col("low").alias("high"), F.col("root").alias("low"))
        )
        pairs = cut_lineage(
            moved.union(smallest.select("high", F.col("root").alias("low"))).distinct()
        )
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _state(pairs: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    hashed = F.xxhash64("high", "low")
    return tuple(
        pairs.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20))).first()
    )
