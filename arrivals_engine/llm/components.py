"""Connected components of a graph that is held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_engine.workspace import checkpointed


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an edge.

    ``edges`` has the whole-number columns ``u`` and ``v``; loops and repeated
    edges do no harm.  Alternating star contraction: larger neighbours, then
    smaller ones, are hung on a node's least neighbour until only stars are left.
    Minima are taken before the join, so a hub's edges can be split over tasks.
    Between the rounds the edges lie in one partition per core: they are narrow,
    and every file that a round writes costs disk and time however few edges it has.
    """
    cores = edges.sparkSession.sparkContext.defaultParallelism
    edges = checkpointed(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().coalesce(cores))
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_least_neighbour(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = _least_neighbour(large)
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = checkpointed(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().coalesce(cores))
        # Done when every node hangs on one other node, and that one on none.
        ends = edges.select("u", F.lit(1).alias("n")).unionByName(edges.select(F.col("v").alias("u"), F.lit(0).alias("n")))
        if ends.groupBy("u").agg(F.sum("n").alias("above"), F.min("n").alias("least")).where("above > 1 or above > least").isEmpty():
            break
    return star_members(edges)


def star_members(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` where every edge already leads to its centre."""
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
