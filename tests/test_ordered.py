"""Test range-partitioned running totals and quantiles against window functions and sorting."""

import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crashgauge.operators import vocabulary
from crashgauge.operators.ordered import (
    median,
    percentile,
    cumulative_value_counts,
    with_running_totals,
)
from crashgauge.plans import evaluation
from crashgauge.session import settings, create_small_dataframe
from tests.comparing import assert_matches_sql, assert_rows, collect_rows


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Disable AQE coalescing, which would merge these small range partitions into one."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 90% of rows have a null group key."""
    row_id = F.col("id")
    return spark.range(20_000).withColumns(
        {"group": F.when(row_id % 10 == 0, row_id % 7), "amount": row_id % 5 - 1}
    )


@pytest.mark.parametrize("by", [["group"], []])
def test_running_totals_match_window_function(skewed, by):
    window = Window.partitionBy(*by)
    running_total = F.sum("amount").over(window.orderBy(F.desc("id")))
    total = F.sum("amount").over(window)
    assert_rows(
        with_running_totals(skewed, by, [F.desc("id")], ["amount"]),
        skewed.select("*", running_total, total),
    )


def test_hot_key_is_spread_across_partitions(skewed):
    totals_df = with_running_totals(skewed, ["group"], ["id"], ["amount"])
    partition_sizes_df = totals_df.groupBy(F.spark_partition_id()).agg(
        F.count("amount_so_far")
    )
    assert (
        max(row_count for _, row_count in collect_rows(partition_sizes_df)) < 20_000 / 4
    )


def test_quantiles_count_duplicate_values(spark):
    groups = {
        "even": [1, 2, 2, 3, 8, 9],
        "odd": [5, 5, 7],
        "single": [-4],
        "long": list(range(1, 201)),
    }
    df = create_small_dataframe(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    cumulative_df = cumulative_value_counts(df, ["name"], "x")
    quantiles_df = cumulative_df.groupBy("name").agg(
        median("x"), percentile("x", 50), percentile("x", 99)
    )
    nearest_rank_percentiles = {
        "even": (2, 9),
        "odd": (5, 7),
        "single": (-4, -4),
        "long": (100, 198),
    }
    expected = [
        (
            name,
            *map(
                float,
                (statistics.median(groups[name]), *nearest_rank_percentiles[name]),
            ),
        )
        for name in groups
    ]
    assert_rows(quantiles_df, expected)


def test_roc_curves_are_exact_across_range_partitions(spark, medium_dir):
    assert_matches_sql(
        evaluation.roc_curve_points(spark, medium_dir),
        evaluation.ROC_CURVE_POINTS_SQL,
        medium_dir,
    )


def test_most_frequent_spellings_respects_broadcast_byte_limit(spark):
    spellings = ["huge" * 100] * 9 + ["é" * 30] * 3 + ["b" * 60] * 2 + ["c" * 60]
    df = create_small_dataframe(
        spark, [(spelling,) for spelling in spellings], "weather_condition string"
    )
    assert_rows(vocabulary.most_frequent_spellings(df, 250), [("é" * 30,), ("b" * 60,)])
