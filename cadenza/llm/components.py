"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.storage import stored


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node that has a link; root is the smallest node reachable.

    ``links`` holds undirected links between the long columns ``a`` and ``b``, in any order and
    with repeats; null ends and self links are ignored. Each round hangs every node's larger
    neighbours, then its smaller ones, on the smallest node near it. The number of rounds grows
    with the logarithm of the longest path, and the links never outgrow the first table. A node
    with very many links is only ever aggregated or joined to one row, never gathered.
    """
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    edges = stored(edges.where("hi <> lo").distinct())
    before = _content(edges)
    while before[0]:
        edges = stored(_hang_smaller(_hang_larger(edges)))
        after = _content(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    return roots.unionByName(edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())


def _content(edges: DataFrame) -> tuple:
    """Count and order-free hash, to see whether a round changed anything."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.select(F.col("lo").alias("node"), F.col("hi").alias("near")).unionByName(
        edges.select(F.col("hi").alias("node"), F.col("lo").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (
        edges.withColumnRenamed("lo", "node").join(least, "node")
        .select("hi", F.least("node", "least").alias("lo")).distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these neighbours."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.unionByName(least.withColumnRenamed("least", "lo")).distinct()
