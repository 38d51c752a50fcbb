"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import cut_lineage


def _signature(edges: DataFrame) -> tuple:
    # Decimal sums cannot overflow, whatever the number of edges.
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node (`component`) of every `node` that has an edge in `edges` (a, b).

    Alternates two rewritings of the edge table until it stops changing: first every larger
    neighbour of a node, then every smaller one, is linked to the smallest neighbour instead.
    The table never grows and ends as stars around each component's smallest node, after a
    number of steps logarithmic in the graph's size. Self-loops are allowed and keep a node.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    now = edges.where("a <> b")
    before = None
    while (seen := _signature(now)) != before:
        before = seen
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = cut_lineage(small.select("a", F.col("m").alias("b"))
                          .union(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
    return (nodes.join(now.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
