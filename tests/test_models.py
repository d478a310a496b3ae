"""Test the three classifiers against NumPy reference optima and on held-out data."""

from contextlib import ExitStack
from threading import Barrier, Event
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml import Estimator
from crashgauge.models import experiments, training
from crashgauge.models.classifiers import Forest, load_model, predict_each
from crashgauge.models.training import (
    STANDARD_MODELS,
    TrainingSet,
    fit_logistic,
    fit_standard,
    fit_svm,
)
from crashgauge.operators.model_input import build_model_input
from crashgauge.operators.splits import ACCIDENT_KEY
from crashgauge.plans import modelling as queries
from crashgauge.plans.sampling import train_test_split
from crashgauge.session import map_concurrently, one_reducer_per_core
from tests import by_hand
from tests.comparing import assert_rows
from tests.invented import make_accident, make_dataframe


@pytest.fixture(scope="module")
def models(spark, few_rows):
    training_set = TrainingSet.of(few_rows)
    return map_concurrently(
        spark, lambda kind: fit_standard(kind, training_set), STANDARD_MODELS
    )


def split_train_test(predictions_df, history_df):
    pdf = predictions_df.join(history_df.drop("label"), "accident_id").toPandas()
    assert pdf["accident_id"].nunique() == len(pdf) == history_df.count()
    return pdf[pdf["side"] == "train"], pdf[pdf["side"] == "test"]


def assert_same_linear_model(train, test):
    weights = np.linalg.lstsq(by_hand.design_matrix(train), train["margin"])[0]
    np.testing.assert_allclose(
        by_hand.design_matrix(test, train) @ weights, test["margin"], atol=1e-8
    )


def test_logistic_regression_converges_to_minimum_log_loss(
    spark, medium_dir, history, job_log
):
    predictions_df = queries.logistic_predictions(spark, medium_dir)
    train, test = split_train_test(predictions_df, history)

    min_loss = by_hand.min_log_loss(by_hand.design_matrix(train), train["label"])
    assert by_hand.mean_log_loss(train["margin"], train["label"]) == pytest.approx(
        min_loss, abs=1e-6
    )
    assert_same_linear_model(train, test)
    np.testing.assert_allclose(test["probability"], by_hand.sigmoid(test["margin"]))
    assert (test["prediction"] == (test["probability"] > 0.5)).all()
    assert (
        predictions_df.select("accident_id", "label", "side")
        .exceptAll(train_test_split(spark, medium_dir))
        .isEmpty()
    )
    assert str(round((test["prediction"] == test["label"]).mean(), 4)) in job_log.text


def test_svm_approaches_minimum_hinge_loss(spark, medium_dir, history):
    train, test = split_train_test(queries.svm_predictions(spark, medium_dir), history)
    min_loss = by_hand.min_hinge_loss(by_hand.design_matrix(train), train["label"])
    assert by_hand.mean_hinge_loss(train["margin"], train["label"]) == pytest.approx(
        min_loss, abs=0.003
    )
    assert_same_linear_model(train, test)
    assert (test["prediction"] == (test["margin"] > 0)).all()


def test_forest_held_out_auc_is_comparable_to_logistic_regression(
    spark, medium_dir, history
):
    train, test = split_train_test(
        queries.forest_predictions(spark, medium_dir), history
    )
    weights = by_hand.fit_logistic_weights(by_hand.design_matrix(train), train["label"])
    logistic_auc = by_hand.roc_area(
        by_hand.design_matrix(test, train) @ weights, test["label"]
    )
    assert by_hand.roc_area(test["probability"], test["label"]) > logistic_auc - 0.05
    assert (test["prediction"] == (test["probability"] > 0.5)).all()


def test_shared_training_set_is_checkpointed_once(spark, few_rows, monkeypatch):
    checkpoint_spy = Mock(wraps=training.checkpoint)
    monkeypatch.setattr(training, "checkpoint", checkpoint_spy)
    training_set = TrainingSet.of(few_rows)
    map_concurrently(
        spark, lambda kind: fit_standard(kind, training_set), ["logistic", "forest"]
    )
    assert checkpoint_spy.call_count == 1
    assert (
        len(training_set.only(["distance"]).arranged_vectors().first()["features"]) == 1
    )


@pytest.mark.parametrize("fit_linear", [fit_logistic, fit_svm])
def test_linear_fit_coalesces_partitions_without_changing_weights(
    few_rows, fit_linear, monkeypatch
):
    expected = fit_linear(TrainingSet.of(few_rows), max_iterations=3)
    partition_counts = set()
    original_fit = Estimator.fit

    def fit_spy(estimator, vectors_df):
        partition_counts.add(vectors_df.rdd.getNumPartitions())
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(Estimator, "fit", fit_spy)
    monkeypatch.setattr(training, "PARTITION_ROWS", 8)
    assert fit_linear(
        TrainingSet.of(few_rows), max_iterations=3
    ).weights == pytest.approx(expected.weights)
    assert partition_counts == {24}


def test_forest_fit_on_many_partitions_uses_one_reducer_per_core_without_changing_predictions(
    spark, few_rows, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(training, "PARTITION_ROWS", max(200 // num_cores, 1))
    training_set = TrainingSet.of(few_rows)
    reducer_counts = []
    original_fit = Estimator.fit
    baseline_model = Forest(
        training_set.encoding,
        training.forest_estimator(5, 3, seed=1).fit(training_set.arranged_vectors()),
    )

    def fit_spy(estimator, vectors_df):
        reducer_counts.append(
            vectors_df._jdf.toJavaRDD()
            .zipWithUniqueId()
            .groupByKey()
            .getNumPartitions()
        )
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(Estimator, "fit", fit_spy)
    assert_rows(
        training.fit_forest(training_set, 5, 3, seed=1).predict(few_rows),
        baseline_model.predict(few_rows),
    )
    assert reducer_counts == [num_cores]


@pytest.mark.parametrize("chosen", [None, "3"])
def test_parallelism_is_restored_after_last_overlapping_fit(spark, request, chosen):
    conf_key = "spark.default.parallelism"
    conf = spark.sparkContext._conf
    request.addfinalizer(lambda: conf._jconf.remove(conf_key))
    if chosen:
        conf.set(conf_key, chosen)
    with ExitStack() as first_context:
        first_context.enter_context(one_reducer_per_core(spark))
        with one_reducer_per_core(spark):
            first_context.close()
            assert conf.get(conf_key) == (
                chosen or str(spark.sparkContext.defaultParallelism)
            )
    assert conf.get(conf_key) == chosen


def test_forest_fit_that_saturates_cluster_waits_for_linear_fits(
    few_rows, models, monkeypatch
):
    forest_started, overlaps = Event(), {}

    def fake_fit(kind, *_):
        if kind == "forest":
            forest_started.set()
        else:
            overlaps[kind] = forest_started.wait(1)
        return models[kind]

    monkeypatch.setattr(training, "PARTITION_ROWS", 1)
    monkeypatch.setattr(experiments, "fit_standard", fake_fit)
    report_df = experiments.compare_standard_models(few_rows)
    assert overlaps == {"logistic": False, "svm": False}
    assert_rows(report_df.select("model"), [(kind,) for kind in STANDARD_MODELS])
    assert list(
        training.fit_each(TrainingSet.of(few_rows), str, ["forest", "svm"])
    ) == ["forest", "svm"]


def test_all_fits_run_concurrently_on_small_training_set(few_rows):
    start_barrier = Barrier(len(STANDARD_MODELS), timeout=60)
    arrival_indices = training.fit_each(
        TrainingSet.of(few_rows), lambda _: start_barrier.wait(), STANDARD_MODELS
    )
    assert sorted(arrival_indices.values()) == [0, 1, 2]


def test_standard_forest_has_100_trees_with_max_depth_5(models):
    depths = [tree.depth for tree in models["forest"].trees.trees]
    assert (len(depths), max(depths)) == (100, 5)


def test_save_and_load_preserves_predictions(spark, few_rows, models, tmp_path):
    for name, model in models.items():
        model.save(spark, f"{tmp_path}/{name}")
    loaded_models = {name: load_model(spark, f"{tmp_path}/{name}") for name in models}
    assert_rows(
        predict_each(loaded_models, few_rows, ACCIDENT_KEY),
        predict_each(models, few_rows, ACCIDENT_KEY),
    )


@pytest.mark.parametrize(
    ("levels", "prediction"), [((1, 2), 0), ((3, 4), 1), ((1, 1, 3), 0), ((1, 3, 3), 1)]
)
def test_models_predict_majority_class_when_features_are_uninformative(
    spark, rule, levels, prediction
):
    accidents = [
        make_accident(index, severity=level) for index, level in enumerate(levels)
    ]
    input_df = build_model_input(make_dataframe(spark, "accidents", accidents), rule)
    training_set = TrainingSet.of(input_df)
    predictions_df = predict_each(
        {kind: fit_standard(kind, training_set) for kind in STANDARD_MODELS},
        input_df,
        [],
    )
    assert_rows(
        predictions_df.select("model", "prediction").distinct(),
        [(kind, prediction) for kind in STANDARD_MODELS],
    )


def test_unknown_model_kind_raises_error(few_rows):
    with pytest.raises(ValueError, match="choose from logistic, svm, forest"):
        fit_standard("perceptron", TrainingSet.of(few_rows))
