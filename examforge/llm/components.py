"""Connected components of a graph that stays distributed: only counts reach the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examforge.sources.sinks import materialize


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each vertex's neighbours (those above it, or it and those below it) to the least vertex among them all."""
    both = edges if not larger_only else edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(least, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component``, the least vertex connected with it, for the vertices of ``links`` (``a``, ``b``).

    Repeats two steps that hang neighbours on the least vertex they know until nothing changes, which takes about the
    logarithm of the longest path. Each state is a written table. Links of a vertex with itself are ignored.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        new_state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state or new_state[0] == 0:
            break
        state = new_state
        edges = materialize(_towards_least(_towards_least(edges, True), False), "links")
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
