"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import stored


def _towards_lowest(links: DataFrame) -> DataFrame:
    """Each node's neighbours linked to the lowest of them, or to the node if that is lower."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return links.join(lowest, "a").select("a", "b", "low")


def component_roots(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (``a``, ``b``) but the roots, its component's lowest node.

    Returns ``a`` (the node) and ``b`` (the root).  Edges are turned by
    two steps until all point to a root: larger neighbours go to the lowest
    neighbour, then smaller ones do.  The number of edges never grows, and
    only their count and a checksum reach the driver.  Loops and repeated
    edges change nothing.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _towards_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        turned = _towards_lowest(larger)
        edges = stored(turned.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(turned.select("a", F.col("low").alias("b"))).where("a > b").distinct(), "components")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return edges
        before = now
