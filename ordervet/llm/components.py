"""Connected components of an edge list, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordervet.llm.staging import splittable, staged


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low")).select(
        splittable("u").alias("u"), F.least("u", "low").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.join(_lowest(both), "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    low = _lowest(edges)
    moved = (edges.join(low, "u").where("v > low")
             .select(F.col("v").alias("u"), F.col("low").alias("v")))
    return moved.unionByName(low.select("u", F.col("low").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 2**31)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every vertex of `edges` the smallest vertex that it can reach.

    `edges` has two whole-number columns, `u` and `v`; direction, repeats,
    loops and nulls do not matter. Returns `id` and `component_id` for each
    vertex with a link to another one. Every round hangs vertices under
    smaller neighbours, which takes a number of rounds that grows with the
    logarithm of the longest path. No vertex's neighbours are gathered.
    """
    edges = staged(edges.where("u != v").select(
        F.greatest("u", "v").cast("long").alias("u"),
        F.least("u", "v").cast("long").alias("v")).distinct(), "edges")
    before, now = None, _state(edges)
    while now != before:
        edges = staged(_small_star(_large_star(edges)), "edges")
        before, now = now, _state(edges)
    low = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return low.unionByName(roots)
