"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrace.session import materialize


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or not larger) neighbours to the smallest of
    the node and all its neighbours, so every component turns into a star."""
    near = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = near.join(least, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """``(id, component)`` for every end of a link between two different ids;
    the component is its smallest id. Repeated and reversed links don't matter."""
    edges = links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).filter("a != b").distinct()
    before = None
    while True:
        edges = materialize(_stars(materialize(_stars(edges, larger=True)), larger=False))
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
