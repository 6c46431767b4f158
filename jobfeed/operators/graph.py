"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfeed.session import Scratch


def connected_components(edges: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """(vertex, component): the least vertex of the component of every vertex that has an edge.

    ``edges`` has two columns of one orderable type; direction, repeats, loops
    and nulls do not matter.  A vertex without an edge to another is not
    listed: it is its own component.

    Each round points every vertex's greater neighbours, then its lesser ones,
    at its least neighbour (the alternating large-star and small-star steps).
    That keeps the components and never adds edges, and the graph becomes one
    star per component after a number of rounds that grows with the logarithm
    of its size.  The loop ends when a round changes nothing.
    """
    scratch = scratch or Scratch(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    links = scratch.keep(
        edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    state = _fingerprint(links)
    while True:
        shorter = scratch.keep(_small_star(_large_star(links)))
        scratch.drop(links)
        links, before, state = shorter, state, _fingerprint(shorter)
        if state == before:
            break
    roots = links.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Join each vertex's greater neighbours to the least vertex around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Join each vertex and its lesser neighbours to the least of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free hash of an edge table."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
