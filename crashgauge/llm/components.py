"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgauge.operators.basics import broadcast_if_small
from crashgauge.sources.tables import scratch_table


def _orient_edges(edges_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    oriented_df = edges_df.select(
        F.greatest("a", "b").alias("node"),
        F.least("a", "b").alias("lower"),
        *passthrough_cols
    )
    return oriented_df.filter("node != lower")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges ``a``-``b``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    In each iteration, a node takes its smallest neighbour as its parent. That edge is redirected to the grandparent
    (pointer jumping), and every other edge is rewired to the parents of its endpoints. This halves path lengths and
    never increases the edge count. Each iteration is materialized, which truncates the lineage and lets adaptive query
    execution split joins that are skewed by the root of a very large component.
    """
    oriented_df = scratch_table(_orient_edges(edges_df).distinct())
    while True:
        parents_df = broadcast_if_small(
            scratch_table(
                oriented_df.groupBy("node").agg(F.min("lower").alias("parent"))
            )
        )
        is_parent_edge = F.col("lower") == F.col("parent")
        rewired_df = (
            oriented_df.join(parents_df, "node")
            .join(parents_df.toDF("lower", "lower_parent"), "lower", "left")
            .select(
                F.when(is_parent_edge, F.col("node"))
                .otherwise(F.col("parent"))
                .alias("a"),
                F.coalesce("lower_parent", "lower").alias("b"),
                (~is_parent_edge | F.col("lower_parent").isNotNull()).alias("moved"),
            )
        )
        oriented_df = scratch_table(
            _orient_edges(rewired_df, "moved")
            .groupBy("node", "lower")
            .agg(F.max("moved").alias("moved"))
        )
        if oriented_df.filter("moved").isEmpty():
            return oriented_df.select("node", F.col("lower").alias("root"))
