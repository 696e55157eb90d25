"""Connected components of a link table, found by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of ``links(a, b)``; the component is its
    smallest node. Links may repeat and point either way; a link with a null end or of a
    node to itself counts for nothing.

    Each pass hooks the neighbours of a node to the smallest of them, first the larger ones
    and then the smaller ones, until the links are stars around the smallest nodes. The
    number of passes grows with the logarithm of the longest chain. No node's neighbours
    are ever gathered: only their minimum is, so a hub with very many links is no burden.
    """
    edges = cut_lineage(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while True:
        edges = cut_lineage(_hook_smaller(_hook_larger(edges)))
        previous, state = state, _state(edges)
        if state == previous:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _hook_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (edges.select(F.col("b").alias("a"), F.col("a").alias("larger"))
            .join(least, "a")
            .select(F.col("larger").alias("a"), F.least("a", "least").alias("b")).distinct())


def _hook_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (edges.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct())
