"""Tests for isotonic calibration against its closed-form solution."""

import math
import random

import pytest

from crashgauge.jobs.calibration import apply_calibration, recalibrate
from crashgauge.plans.evaluation import recalibrate_scores
from crashgauge.session import settings, create_small_dataframe
from tests.comparing import assert_rows

LOG_SCHEMA = "run_id bigint, score double, severity int"


def fit_reference_isotonic(labelled_counts, severe_counts):
    """Fit least-squares isotonic regression: at each index, take the max over starts of the min over ends of the interval mean."""
    indexes = range(len(labelled_counts))
    means = {
        (start, end): sum(severe_counts[start : end + 1])
        / sum(labelled_counts[start : end + 1])
        for start in indexes
        for end in indexes[start:]
    }
    return [
        max(min(means[start, end] for end in indexes[i:]) for start in indexes[: i + 1])
        for i in indexes
    ]


def test_run_spanning_many_range_partitions_matches_reference_fit(spark, tmp_path):
    rng, log_rows, expected = random.Random(1), [], []
    for run_id, slope in ((1, 1), (2, 0), (3, -1)):
        labelled_counts = [rng.randint(1, 4) for _ in range(80)]
        severe_counts = [
            sum(rng.random() < 0.5 + slope * (i - 40) / 90 for _ in range(n))
            for i, n in enumerate(labelled_counts)
        ]
        for i, fitted in enumerate(
            fit_reference_isotonic(labelled_counts, severe_counts)
        ):
            log_rows += [(run_id, i - 9.5, 3)] * severe_counts[i] + [
                (run_id, i - 9.5, 2)
            ] * (labelled_counts[i] - severe_counts[i])
            expected.append(
                (run_id, i - 9.5, labelled_counts[i], labelled_counts[i], fitted)
            )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(
            recalibrate(
                create_small_dataframe(spark, log_rows, LOG_SCHEMA), str(tmp_path)
            ),
            expected,
        )


def test_unseen_scores_use_preceding_step_in_fitted_and_saved_calibration(
    spark, tmp_path
):
    log_rows = [
        (1, 1.0, 4),
        (1, 2.0, 1),
        (1, 2.0, 1),
        (1, 2.0, None),
        (1, 4.0, 5),
        (1, 0.0, None),
        (1, -0.0, None),
    ]
    log_rows += [
        (1, 3.9, None),
        (1, math.nan, 3),
        (1, math.inf, 1),
        (1, None, 1),
        (2, 0.5, None),
    ]
    assert_rows(
        recalibrate(
            create_small_dataframe(spark, log_rows, LOG_SCHEMA), f"{tmp_path}/fitted"
        ),
        [
            (1, 0.0, 2, 0, 1 / 3),
            (1, 1.0, 1, 1, 1 / 3),
            (1, 2.0, 3, 2, 1 / 3),
            (1, 3.9, 1, 0, 1 / 3),
            (1, 4.0, 1, 1, 1.0),
            (2, 0.5, 1, 0, None),
        ],
    )
    new_scores_df = create_small_dataframe(
        spark, [(1, -7.0, 3), (1, 4.0, 1), (1, 99.0, 1), (3, 1.0, 1)], LOG_SCHEMA
    )
    calibrated_df = apply_calibration(
        new_scores_df, f"{tmp_path}/fitted", f"{tmp_path}/later"
    )
    assert_rows(
        calibrated_df,
        [(1, -7.0, 1, 1 / 3), (1, 4.0, 1, 1.0), (1, 99.0, 1, 1.0), (3, 1.0, 1, None)],
    )
