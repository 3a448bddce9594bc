"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookrank.llm.text import Scratch


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links the neighbours of each node to the smallest node among them and itself.

    ``larger_only``: moves the neighbours larger than the node; otherwise the
    node and its smaller neighbours.
    """
    if larger_only:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    linked = both.join(smallest, "a")
    moved = (linked.where(F.col("b") > F.col("a")) if larger_only
             else linked.select("b", "low").union(smallest.select(F.col("a").alias("b"), "low")))
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(id, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Alternates two steps that relink neighbours to smaller nodes until all
    edges lead straight to the smallest; the number of steps grows with the
    logarithm of the longest path. No node's neighbours are collected.
    """
    current = scratch.save(edges.select("a", "b").where(F.col("a") != F.col("b")).distinct())
    digest = None
    while True:
        large = scratch.save(_towards_smallest(current, larger_only=True))
        small = scratch.save(_towards_smallest(large, larger_only=False))
        scratch.drop(current, large)
        current = small
        latest = current.agg(F.count("*"), F.coalesce(F.expr("bit_xor(xxhash64(a, b))"), F.lit(0))).first()
        if latest == digest:
            break
        digest = latest
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
