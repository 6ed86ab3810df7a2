"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from klaxon.llm.common import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours of every node on the smallest of them: the larger neighbours if `large`,
    else the smaller ones and the node itself."""
    both = edges.union(edges.select("b", "a")) if large else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    hung = both.join(least, "a")
    if large:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select("a", F.col("least").alias("b"))
    return hung.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).distinct()


def components(edges: DataFrame) -> DataFrame:
    """`(node, component)` for every node of `edges(a, b)`, numbers of any order; the component
    is its smallest node. Alternates two star contractions until the edges stay as they are;
    every step is a pre-aggregated minimum and a join, written out, and no step gathers the
    neighbours of a node in one place."""
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    last = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
        edges = written(_star(_star(edges, large=True), large=False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", F.col("b").alias("component")).distinct())
