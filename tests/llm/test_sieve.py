"""Tests for the Bloom filter split against exact key membership."""

import pytest
from pyspark.sql import functions as F

from crashgauge.llm.sieve import BLOOM_FILTER_BITS, split_by_bloom_filter
from tests.llm.corpus import get_executed_plan


@pytest.mark.parametrize(
    ("bits", "most_passing"), [(64, 5000), (4096, 1200), (BLOOM_FILTER_BITS, 505)]
)
def test_split_has_no_false_negatives_and_preserves_all_rows(spark, bits, most_passing):
    df = spark.range(5000).select(
        F.nullif("id", F.lit(0)).alias("key"), F.col("id").alias("sieve_place")
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, F.col("key"), df.filter("sieve_place % 10 = 0").select("key"), bits
    )
    assert candidates_df.columns == unmatched_df.columns == df.columns
    candidate_ids, unmatched_ids = (
        [row_id for _, row_id in split_df.collect()]
        for split_df in (candidates_df, unmatched_df)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(5000))
    assert (
        set(range(0, 5000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= most_passing
    )
    assert "hashpartitioning" not in get_executed_plan(unmatched_df)


def test_empty_bloom_filter_matches_no_rows(spark):
    df = spark.range(10).union(spark.range(10))
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(df, F.col("id"), df.limit(0))
    ] == [0, 20]
