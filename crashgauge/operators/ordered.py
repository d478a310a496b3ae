"""Exact ranks, running totals and quantiles within groups of any size.

An ordered window sends each group to a single task. These operators range-partition the rows instead, then sum each
partition independently, offset by the total of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashgauge.session import checkpoint, get_shuffle_partitions


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_so_far`` (including the current row) and ``<name>_total`` per group for each of ``sum_cols``.

    Rows must be unique on ``order_cols`` within a group, so aggregate ties first.
    """
    # Range boundaries are sampled. Checkpoint so that both consumers below see the same partitioning.
    ranged_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    # Build one offset row per group and range, so each window holds at most one row per partition.
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = {name: F.sum(name) for name in sum_cols}
    offsets = (
        ranged_df.groupBy(*group_cols, "_range")
        .agg(*(total.alias(name) for name, total in sums.items()))
        .select(
            *group_cols,
            "_range",
            F.lit(True).alias("_opening"),
            *(
                total.over(group_window).alias(f"{name}_total")
                for name, total in sums.items()
            ),
            *(total.over(preceding_window).alias(name) for name, total in sums.items()),
        )
    )

    # Assign each range its own task. Hash partitioning would give some tasks several ranges and others none.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(F.asc_nulls_last("_opening"), *order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ranged_df.unionByName(offsets, allowMissingColumns=True)
        .repartitionById(num_partitions, "_range")
        .select(
            *df.columns,
            "_opening",
            *(
                total.over(running_window).alias(f"{name}_so_far")
                for name, total in sums.items()
            ),
            *(
                F.first(f"{name}_total").over(running_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
        .filter("_opening IS NULL")
        .drop("_opening")
    )


def cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Return ``rows``, ``rows_so_far`` and ``rows_total`` per group and distinct value, accumulated ascending."""
    return with_running_totals(
        df.groupBy(*group_cols, column).agg(F.count("*").alias("rows")),
        group_cols,
        [column],
        ["rows"],
    )


def percentile(column: str, percent: int) -> Column:
    """Aggregate ``cumulative_value_counts`` output to the exact nearest-rank percentile, without interpolation."""
    reaches_rank = 100 * F.col("rows_so_far") >= percent * F.col("rows_total")
    return F.min(F.when(reaches_rank, F.col(column)))


def median(column: str) -> Column:
    """Aggregate ``cumulative_value_counts`` output to the median, averaging the middle two values for even counts."""
    past_midpoint = 2 * F.col("rows_so_far") > F.col("rows_total")
    return (percentile(column, 50) + F.min(F.when(past_midpoint, F.col(column)))) / 2
