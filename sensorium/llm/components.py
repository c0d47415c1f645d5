"""Connected components of a graph that only exists as a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.sources.stores import written


def _least_neighbours(links: DataFrame) -> DataFrame:
    """Stored, since Spark only splits the links of one node over tasks if both sides of a join are plain tables."""
    return written(links.groupBy("a").agg(F.min("b").alias("least")), "least")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``) that is not its own root.

    The root is the least node that can be reached. Each round links every node's neighbours
    to the least of them, first those above it, then those below it, until each node points
    at its root. The number of rounds grows with the logarithm of the longest path. Minima are
    combined before the shuffle and no group is ever gathered, so a node can have any number
    of links. No side of a join is broadcast: each would pass through the driver, in every round.
    Links with a null end are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = written(edges.where("a > b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least_neighbours(both).select("a", F.least("a", "least").alias("least"))
        above = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        above = above.where("a > b").distinct()
        least = _least_neighbours(above)
        below = above.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(below.where("a > b").union(least).distinct(), "links")
