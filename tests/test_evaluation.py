"""Test metrics against hand-computed values and estimates against exact results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashgauge.operators.confusion import (
    bootstrap_intervals,
    count_outcomes,
    with_metrics,
)
from crashgauge.plans import evaluation as queries
from crashgauge.session import create_small_dataframe
from tests.comparing import assert_rows, shuffle_rows, collect_rows

CONFUSION_MATRIX_SCHEMA = "tn bigint, fp bigint, fn bigint, tp bigint"


def test_precision_and_recall_use_severe_as_positive_class_unless_swapped(spark):
    confusion_df = count_outcomes(
        create_small_dataframe(
            spark, [(0, 1), (0, 1), (0, 0), (1, 1)], "label int, prediction int"
        )
    )
    assert_rows(with_metrics(confusion_df), [(1, 2, 0, 1, 0.5, 0.3333, 1.0, 0.5)])
    assert_rows(
        with_metrics(confusion_df, swapped=True), [(1, 0, 2, 1, 0.5, 1.0, 0.3333, 0.5)]
    )


def test_precision_recall_and_f1_are_zero_without_severe_predictions(spark):
    assert_rows(
        with_metrics(
            create_small_dataframe(spark, [(1, 0, 1, 0)], CONFUSION_MATRIX_SCHEMA)
        ),
        [(1, 0, 1, 0, 0.5, 0.0, 0.0, 0.0)],
    )


def test_metrics_round_half_up(spark):
    true_positives = 2 * F.col("id") + 1
    confusion_df = spark.range(10_000).withColumns(
        {
            "tp": true_positives,
            "fp": 20_000 - true_positives,
            "tn": F.lit(0),
            "fn": F.lit(0),
        }
    )
    assert (
        with_metrics(confusion_df)
        .filter(F.col("precision") != (F.col("id") + 1) / 10_000)
        .isEmpty()
    )


def assert_auc_close(binned_df, exact_df):
    for binned_row, exact_row in zip(
        sorted(collect_rows(binned_df)), sorted(collect_rows(exact_df)), strict=True
    ):
        assert binned_row[:-1] == exact_row[:-1]
        assert binned_row[-1] == pytest.approx(exact_row[-1], abs=0.003)


def test_bootstrap_intervals_match_row_level_resampling(spark):
    counts = (150, 20, 25, 45)
    confusion_df = create_small_dataframe(
        spark, [(1, *counts)], f"run_id bigint, {CONFUSION_MATRIX_SCHEMA}"
    )
    intervals = {
        row["metric"]: row
        for row in bootstrap_intervals(confusion_df, ["run_id"]).collect()
    }

    resamples = np.random.default_rng(4).choice(
        np.repeat(range(4), counts), (20_000, sum(counts))
    )
    tn, fp, fn, tp = ((resamples == outcome).sum(axis=1) for outcome in range(4))
    metrics = {
        "accuracy": (tp + tn) / sum(counts),
        "precision": tp / (tp + fp),
        "recall": tp / (tp + fn),
        "f1": 2 * tp / (2 * tp + fp + fn),
    }
    assert math.isclose(intervals["recall"]["estimate"], 45 / 70)
    for name, values in metrics.items():
        assert (
            np.quantile(values, 0.015)
            <= intervals[name]["low_value"]
            <= np.quantile(values, 0.035)
        )
        assert (
            np.quantile(values, 0.965)
            <= intervals[name]["high_value"]
            <= np.quantile(values, 0.985)
        )


def test_bootstrap_intervals_are_independent_of_partitioning(spark):
    confusion_df = create_small_dataframe(
        spark,
        [(run_id, 50, run_id, 9, 20) for run_id in range(6)],
        f"run_id bigint, {CONFUSION_MATRIX_SCHEMA}",
    )
    assert_rows(
        bootstrap_intervals(shuffle_rows(confusion_df), ["run_id"]),
        bootstrap_intervals(confusion_df, ["run_id"]),
    )
