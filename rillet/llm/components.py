"""Connected components of a graph of any size, by alternating star contractions.

Each round first links the larger neighbours of every node to its smallest
neighbour, then its smaller ones (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The number of edges never grows, long chains
shrink in logarithmically many rounds, and only aggregates and equi-joins are
used, so a node with very many neighbours is combined map-side and split by
adaptive skew joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import cut


def _signature(edges: DataFrame) -> tuple:
    """Row count and two order-independent sums that change whenever the edges do."""
    hashed = edges.select(F.xxhash64("a", "b").alias("h"))
    return tuple(
        hashed.agg(
            F.count("*"), F.sum(F.shiftright("h", 32)), F.sum(F.col("h").bitwiseAND(0xFFFFFFFF))
        ).first()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``.

    A component is named by its smallest node. Edges may repeat, run both ways
    or link a node to itself (such a node alone is its own component); edges
    with a null end are ignored. Without edges the result is empty.
    """
    both_set = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    given = cut(both_set.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    stars = given.where("a != b")
    before = _signature(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = cut(small.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())
        after = _signature(stars)
        if after == before:
            break
        before = after
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = given.where("a = b").select(F.col("a").alias("node")).join(
        members.select("node"), "node", "left_anti"
    )
    return members.unionByName(centres).unionByName(alone.select("node", F.col("node").alias("component"))).distinct()
