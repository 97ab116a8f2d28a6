"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.staging import staged


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with ``low``, the smallest of a and all b beside it."""
    low = edges.groupBy(F.col("a").alias("_a")).agg(F.least(F.col("_a"), F.min("b")).alias("low"))
    return edges.join(low, F.col("a") == F.col("_a")).drop("_a")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: one row (node, component) for every node with an edge.

    ``edges`` has the columns a and b; direction, repeats and edges of a node to itself don't matter.
    Alternates two steps that hang nodes below the smallest known neighbour until every component is
    a star around its smallest node; rounds grow with the logarithm of the longest path.
    """
    edges = staged(edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours of every node move to its smallest one.
        large = _smallest_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Then every node and its smaller neighbours do.
        small = _smallest_neighbour(large).select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = staged(small.select("e.*").filter("a != b").distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
