"""Test the end-to-end jobs that load CSV files and compare four classifiers."""

import numpy as np
import pytest
from crashgauge.operators.model_input import build_model_input
from crashgauge.plans.csv_intake import csv_typed_load
from crashgauge.plans.inputs import usable_history
from crashgauge.plans.modelling import (
    forest_grid_search,
    sample_then_train_report,
    severity_model_report,
)
from crashgauge.plans.sampling import prepare_balanced_sample
from crashgauge.sources.folders import resolve
from tests import by_hand
from tests.comparing import assert_binomial

MODELS = ["forest", "logistic", "svm", "tuned_forest"]


@pytest.fixture(scope="module")
def with_standard_grid(spark, medium_dir):
    queries = [severity_model_report, sample_then_train_report, forest_grid_search]
    return {query: query(spark, medium_dir).toPandas() for query in queries}


@pytest.fixture(scope="module")
def least_area(spark, medium_dir, rule):
    """Return each query's minimum ROC AUC: 0.06 below a NumPy logistic fit on its full input (at least 5,000 rows)."""
    inputs = {
        severity_model_report: build_model_input(
            csv_typed_load(spark, medium_dir), rule, keep=()
        ),
        sample_then_train_report: build_model_input(
            prepare_balanced_sample(spark, medium_dir), rule, keep=()
        ),
        forest_grid_search: usable_history(spark, medium_dir),
    }

    def compute_min_auc(pdf):
        assert len(pdf) >= 5_000
        design = by_hand.design_matrix(pdf)
        return (
            by_hand.roc_area(
                design @ by_hand.fit_logistic_weights(design, pdf["label"]),
                pdf["label"],
            )
            - 0.06
        )

    return {query: compute_min_auc(df.toPandas()) for query, df in inputs.items()}


def test_balanced_sample_produces_balanced_test_set(with_standard_grid):
    for row in with_standard_grid[sample_then_train_report].itertuples():
        assert_binomial(row.tp + row.fn, row.input_rows - row.train_rows, 0.5)
        assert 0.9 * row.sample_rows < row.input_rows <= row.sample_rows


@pytest.mark.parametrize("query", [severity_model_report, sample_then_train_report])
def test_all_four_models_predict_held_out_rows(with_standard_grid, least_area, query):
    report_pdf = with_standard_grid[query]
    (input_rows,), (train_rows,) = set(report_pdf["input_rows"]), set(
        report_pdf["train_rows"]
    )

    assert sorted(report_pdf["model"]) == MODELS
    assert_binomial(train_rows, input_rows, 0.8)
    assert set(report_pdf.eval("tn + fp + fn + tp")) == {input_rows - train_rows}
    assert report_pdf.eval("tp + fn").nunique() == 1
    np.testing.assert_allclose(
        report_pdf["recall"], report_pdf.eval("tp / (tp + fn)"), atol=5e-5
    )
    assert report_pdf["auc"].min() >= least_area[query]
