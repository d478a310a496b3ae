"""Tests for approximate counts and quantiles against exact values, and for the numerical stability of statistics."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashgauge.operators.feature_stats import compute_correlations
from crashgauge.plans.cleaning import approx_distinct_values
from crashgauge.plans.exploration import approx_feature_cuts


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_correlations_are_stable_for_large_mean_and_null_for_constant_column(history):
    overrides = {
        "humidity": F.col("humidity") + 1e12,
        "distance": F.col("distance") * 1e-9,
        "pressure": F.lit(0.1),
    }
    actual = compute_correlations(
        history.withColumns(overrides).repartition(3)
    ).toPandas()
    expected = history.toPandas().assign(pressure=0).corr(numeric_only=True)
    pairs = zip(actual["variable_a"], actual["variable_b"], strict=True)
    np.testing.assert_allclose(
        actual["correlation"], [expected.at[pair] for pair in pairs], atol=1e-10
    )
