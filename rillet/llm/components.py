"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)``: the smallest node that each node reaches, but for roots themselves.

    ``edges`` has the long columns ``node`` and ``root``, in any direction. Large and
    small star steps alternate until every node points at its root; each step only
    moves edges, so their number never grows. Steps are written to the shared folder.
    """
    edges = materialize(edges.where("node <> root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct(), "edges")
    before, now = None, _state(edges)
    while now != before:
        both = edges.union(edges.select(F.col("root"), F.col("node")))
        lowest = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("low"))
        large = (both.join(lowest, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        pairs = large.join(lowest, "node")
        small = (pairs.select("node", F.col("low").alias("root"))
                 .union(pairs.select(F.col("root").alias("node"), F.col("low").alias("root")))
                 .where("node <> root").distinct())
        edges = materialize(small, "edges")
        before, now = now, _state(edges)
    return edges
