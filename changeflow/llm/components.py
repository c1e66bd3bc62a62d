"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.blocks import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Link each neighbour ``b`` of ``a`` to the least node among ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected edges (a, b); root is the least node reachable.

    Alternates two steps that hang neighbours below their least common neighbour until every
    component is a star; the number of steps grows with the logarithm of the longest path. Each
    round is written to the shared folder, so lineage stays short, and only two totals reach the
    driver. Nodes are longs; edges of a node to itself and null ends are ignored.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = now
        both = edges.union(edges.select("b", "a"))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = _to_least(large.where("a <> b").distinct())
        edges = stored(small.select("a", F.col("m").alias("b")).union(small.select("b", "m"))
                       .where("a <> b").distinct(), "edges")
