"""Connected components of a table of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.session import materialize


def _state(edges: DataFrame) -> tuple:
    """Tells tables of distinct links apart, of any number of links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it reaches) for every
    node of ``links`` (``a``, ``b``: bigint) that is not itself the smallest.

    Each turn links every node's larger neighbours to its smallest neighbour,
    then its smaller ones, which halves long chains; it ends when no link
    changes.  Links are never gathered by node, so a node may have any number.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .filter("a != b").distinct()
    edges = materialize(edges, "links")
    before, now = None, _state(edges)
    while now != before:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")) \
            .select("a", F.least("a", "low").alias("low"))
        edges = both.join(low, "a").filter("b > a") \
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = edges.join(low, "a").filter("b != low") \
            .select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .union(low.select("a", F.col("low").alias("b"))).distinct()
        edges = materialize(edges, "links")
        before, now = now, _state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
