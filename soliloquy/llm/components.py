"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soliloquy.session import checkpoint_dir

MAX_ROUNDS = 50


def _to_minimum(edges: DataFrame) -> DataFrame:
    """Rows (u, v, m): m is the smallest of u and its neighbours v.  The minima are stored
    first, so that the join shuffles both sides and a hub's edges can be split."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return edges.join(least.checkpoint(), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = _to_minimum(both).where("v > u")
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    linked = _to_minimum(down)
    members = linked.select("v", "m").union(linked.select("u", "m")).toDF("u", "v")
    return members.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v); a component is named by its
    smallest node.  Nulls and loops link nothing.  Fails if it has not converged after
    ``MAX_ROUNDS`` rounds (far above the logarithmic number that graphs take)."""
    checkpoint_dir(edges.sparkSession)
    edges = edges.select("u", "v").where("u != v").checkpoint()
    mark = None
    for _ in range(MAX_ROUNDS):
        edges = _small_star(_large_star(edges).checkpoint()).checkpoint()
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(row) == mark:
            stars = edges.toDF("node", "component")
            return stars.union(stars.select("component", "component").distinct())
        mark = tuple(row)
    raise RuntimeError("connected components did not converge")
