"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.runtime import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Maps each node of ``edges`` (columns a, b) to the smallest node of its
    component: columns node, root.

    Alternates two steps until nothing changes, each saved in the checkpoint
    folder: every node hands the smallest node it knows to its larger
    neighbours, then to its smaller ones.  The number of rounds grows with the
    logarithm of a component's size.  The smallest neighbour comes from an
    aggregate and a join, so a node with very many neighbours is split over
    tasks.
    """
    links = cut_lineage(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    state = _fingerprint(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outward = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        outward = outward.where("a <> b").distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(inward.union(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        before, state = state, _fingerprint(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
