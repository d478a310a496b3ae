"""Tests for class balancing by oversampling and for the jobs that write balanced data."""

import math
from collections import Counter

import pytest
from crashgauge.jobs.preparation import prepare_sample, split_and_balance
from crashgauge.operators import balancing
from crashgauge.operators.balancing import (
    NoSevereRowsError,
    balanced_sample,
    label_complete_reports,
    oversample,
)
from crashgauge.operators.cleaning import drop_incomplete
from crashgauge.plans import sampling as queries
from crashgauge.session import create_small_dataframe
from crashgauge.sources.folders import resolve
from crashgauge.sources.tables import load_table
from tests.comparing import assert_binomial, assert_rows, shuffle_rows, collect_rows
from tests.invented import make_accident, make_dataframe


def make_records_df(spark, rows):
    return create_small_dataframe(spark, rows, "name string, severity int")


def test_oversamples_severe_class_to_mild_class_size(spark, medium_dir):
    class_counts = dict(
        collect_rows(
            label_complete_reports(load_table(spark, medium_dir, "accidents"))
            .groupBy("label")
            .count()
        )
    )
    draws_pdf = queries.oversample_severe(spark, medium_dir).toPandas()

    assert draws_pdf["accident_id"].nunique() == len(draws_pdf) == class_counts[1]
    assert (
        set(draws_pdf["total_draws"]) == {draws_pdf["draws"].sum()} == {class_counts[0]}
    )
    assert_binomial(
        (draws_pdf["draws"] == 0).sum(),
        class_counts[1],
        math.exp(-class_counts[0] / class_counts[1]),
    )
    most_severe_pdf = draws_pdf[draws_pdf["severity"] == 4]
    assert_binomial(
        most_severe_pdf["draws"].sum(),
        class_counts[0],
        len(most_severe_pdf) / class_counts[1],
    )


def test_downsamples_severe_class_when_it_is_the_majority(spark):
    accidents_df = make_dataframe(
        spark,
        "accidents",
        [make_accident(i, severity=1 if i < 3 else 4) for i in range(40)],
    )
    labelled_df = label_complete_reports(accidents_df)
    assert_rows(
        oversample(labelled_df).rows(labelled_df).groupBy("label").count(),
        [(0, 3), (1, 3)],
    )


def test_raises_when_severe_class_is_empty(spark):
    accidents_df = make_dataframe(
        spark,
        "accidents",
        [
            make_accident(1),
            make_accident(2, severity=5),
            make_accident(3, severity=3, city=None),
        ],
    )
    with pytest.raises(NoSevereRowsError):
        oversample(label_complete_reports(accidents_df))
    with pytest.raises(NoSevereRowsError):
        balanced_sample(accidents_df)


def test_sample_is_empty_when_mild_class_is_empty(spark):
    accidents_df = make_dataframe(spark, "accidents", [make_accident(1, severity=3)])
    balanced = oversample(label_complete_reports(accidents_df))
    assert (
        balanced.rows(label_complete_reports(accidents_df)).isEmpty()
        and balanced_sample(accidents_df).isEmpty()
    )
    assert_rows(balanced.split_copies(), [(1, 1, 0, 0, False)])


def test_copies_of_one_accident_are_split_independently(spark, medium_dir):
    split_pdf = (
        queries.balance_then_split(spark, medium_dir)
        .toPandas()
        .set_index("accident_id")
    )
    draws = dict(
        collect_rows(
            queries.oversample_severe(spark, medium_dir).select("accident_id", "draws")
        )
    )
    copies = split_pdf["train_copies"] + split_pdf["test_copies"]

    assert copies[split_pdf["label"] == 1].to_dict() == draws
    assert set(copies[split_pdf["label"] == 0]) == {1}
    assert_binomial(split_pdf["train_copies"].sum(), copies.sum(), 0.8)
    assert split_pdf["leaked"].equals(
        (split_pdf["train_copies"] > 0) & (split_pdf["test_copies"] > 0)
    )
    expected_leaks = sum(
        1 - 0.8**draw_count - 0.2**draw_count
        for draw_count in draws.values()
        if draw_count
    )
    assert_binomial(split_pdf["leaked"].sum(), len(draws), expected_leaks / len(draws))


def test_full_balanced_sample_preserves_mild_record_counts(spark):
    mild_rows = [("a", 1)] * 300 + [("b", 2), ("c", 2), ("c", 2)]
    sample = Counter(
        collect_rows(
            balanced_sample(
                make_records_df(spark, [*mild_rows, ("x", 4), (None, 1), ("y", 5)])
            )
        )
    )
    assert sample == Counter(mild_rows + [("x", 4)] * len(mild_rows))


def test_duplicates_are_sampled_in_proportion_to_frequency(spark):
    rows = [(f"single {i}", severity) for i in range(3_000) for severity in (1, 3)]
    sample = collect_rows(
        balanced_sample(
            make_records_df(spark, rows + [("copy", 1), ("copy", 3)] * 1_000),
            size=2_000,
        )
    )
    assert len(sample) == 2_000
    assert_binomial(sum(severity == 3 for _, severity in sample), 2_000, 1 / 2)
    assert_binomial(sample.count(("copy", 1)), 2_000, 1 / 8)
    assert_binomial(sample.count(("copy", 3)), 2_000, 1 / 8)


def test_sample_is_independent_of_partitioning_and_join_strategy(spark, monkeypatch):
    records_df = make_records_df(spark, [(str(i % 450), 1 + i % 3) for i in range(600)])
    sample = collect_rows(balanced_sample(records_df, size=200))
    monkeypatch.setattr(balancing, "BROADCAST_LIMIT_ROWS", 0)
    assert_rows(balanced_sample(shuffle_rows(records_df), size=200), sample)
