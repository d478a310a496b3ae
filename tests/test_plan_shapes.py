"""Test the physical plan properties that determine whether queries scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from crashgauge.operators.basics import (
    broadcast_if_small,
    repeat_rows,
    repartition_if_small,
)
from crashgauge.plans import cleaning, features, sampling
from crashgauge.plans.inputs import usable_history
from crashgauge.sources.revised_table import get_latest_versions
from crashgauge.sources.tables import load_table
from tests.comparing import collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        cleaning.complete_accidents,
        cleaning.weather_grouping,
        cleaning.accident_durations,
        usable_history,
        features.scaled_features,
        sampling.cv_fold_assignment,
        sampling.sample_fixed_size,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, medium_dir, plan_of, query):
    assert count_shuffles(plan_of(query(spark, medium_dir))) == 0


def test_label_counts_uses_column_pruning_and_partial_aggregation(
    spark, small_dir, plan_of
):
    plan = plan_of(cleaning.label_counts(spark, small_dir))
    assert (
        "ReadSchema: struct<severity:int>" in plan
        and "partial_count" in plan
        and count_shuffles(plan) == 1
    )


def test_null_filters_are_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(cleaning.complete_accidents(spark, small_dir))
    assert re.search(r"PushedFilters:.*IsNotNull\(wind_chill_f\)", plan)


def test_model_input_prunes_description_and_parses_each_timestamp_once(
    spark, small_dir, plan_of
):
    plan = plan_of(usable_history(spark, small_dir))
    assert "description" not in plan and plan.count("RLIKE") == 2


def test_accident_versions_are_partially_deduplicated_before_shuffle(
    spark, small_dir, plan_of
):
    assert "row_number(), 1, Partial" in plan_of(
        get_latest_versions(load_table(spark, small_dir, "accident_updates"))
    )


def test_broadcasts_only_tables_known_to_be_small(spark, plan_of):
    large_df = spark.range(10**9)
    assert "Broadcast" in plan_of(
        large_df.join(
            broadcast_if_small(large_df.distinct(), bounded_by=spark.range(9)), "id"
        )
    )
    assert "Broadcast" not in plan_of(
        large_df.join(broadcast_if_small(spark.range(10**8)), "id")
    )


def test_large_table_is_not_repartitioned(spark):
    large_df = spark.range(10**10)
    assert repartition_if_small(large_df, "id") is large_df


def test_repeat_rows_spreads_copies_across_partitions(spark):
    repeated_df = repeat_rows(
        spark.range(1), ["id"], F.lit(1_000_000), largest=1_000_000
    )
    partition_sizes = [
        size
        for _, size in collect_rows(repeated_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 200_000
