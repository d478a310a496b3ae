"""Query plans for training, tuning, explaining and applying the classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgauge.functions.times import parse_timestamp_ntz
from crashgauge.jobs.modelling import (
    compare_models,
    sample_and_compare,
    train_and_predict,
    tune_forest,
)
from crashgauge.jobs.promotion import retrain, deploy_initial_model
from crashgauge.jobs.revisions import merge_updates
from crashgauge.jobs.scoring import publish_models, score_reports
from crashgauge.models import experiments, explain
from crashgauge.models.training import TrainingSet, fit_forest, fit_logistic
from crashgauge.operators.model_input import build_model_input
from crashgauge.plans.inputs import (
    load_history_and_weather_groups,
    load_new_reports_and_weather_groups,
    restore_archived_csv,
    load_training_history,
)
from crashgauge.session import create_small_dataframe, run_concurrently
from crashgauge.sources.folders import create_scratch_folder
from crashgauge.sources.tables import load_table, scratch_table


def _load_full_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of(scratch_table(load_training_history(spark, data_dir)))


def severity_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression, SVM, random forest and tuned random forest on the raw CSV and compare them."""
    work_dir = create_scratch_folder(spark, "report")
    weather_groups = load_table(spark, data_dir, "weather_groups")
    return compare_models(
        spark,
        restore_archived_csv(spark, data_dir, work_dir),
        weather_groups,
        f"{work_dir}/output",
    )


def sample_then_train_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a balanced sample, then train the four classifiers on it and compare them."""
    work_dir = create_scratch_folder(spark, "report")
    weather_groups = load_table(spark, data_dir, "weather_groups")
    return sample_and_compare(
        spark,
        restore_archived_csv(spark, data_dir, work_dir),
        weather_groups,
        f"{work_dir}/output",
    )


def standard_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare untuned logistic regression, SVM and random forest on an 80/20 train/test split of the history."""
    return experiments.compare_standard_models(load_training_history(spark, data_dir))


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the training split and predict each valid accident's probability of being severe."""
    scored_df = train_and_predict("logistic", load_training_history(spark, data_dir))
    return scored_df.select(
        "accident_id",
        "label",
        "side",
        "margin",
        F.col("score").alias("probability"),
        "prediction",
    )


def svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM on the training split and return each valid accident's margin and predicted class."""
    scored_df = train_and_predict("svm", load_training_history(spark, data_dir))
    return scored_df.select("accident_id", "label", "side", "margin", "prediction")


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 100-tree forest on the training split and predict each valid accident's probability of being severe."""
    scored_df = train_and_predict("forest", load_training_history(spark, data_dir))
    return scored_df.select(
        "accident_id",
        "label",
        "side",
        F.col("score").alias("probability"),
        "prediction",
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated ROC AUC of nine random forest configurations; the best is refitted and tested."""
    return tune_forest(
        load_training_history(spark, data_dir), create_scratch_folder(spark, "tuning")
    ).leaderboard


def score_new_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three standard models on the full history, publish them, and use them to score new reports."""
    work_dir = create_scratch_folder(spark, "scoring")
    publish_models(load_training_history(spark, data_dir), f"{work_dir}/models")
    return score_reports(
        *load_new_reports_and_weather_groups(spark, data_dir),
        f"{work_dir}/models",
        f"{work_dir}/output",
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving model with three challengers trained on the revised history, and promote the best."""
    work_dir, (accidents, weather_groups) = create_scratch_folder(
        spark, "retraining"
    ), load_history_and_weather_groups(spark, data_dir)
    _, revised_df = run_concurrently(
        spark,
        lambda: deploy_initial_model(
            load_training_history(spark, data_dir), f"{work_dir}/models"
        ),
        lambda: merge_updates(
            accidents,
            load_table(spark, data_dir, "accident_updates"),
            f"{work_dir}/history",
        ),
    )
    return retrain(build_model_input(revised_df, weather_groups), f"{work_dir}/models")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's effect on the log odds of a severe accident, in the feature's original units."""
    model = fit_logistic(_load_full_training_set(spark, data_dir))
    rows = [
        (term, model.encoding.row_count, weight)
        for term, weight in explain.feature_effects(model).items()
    ]
    return create_small_dataframe(
        spark, rows, "term string, train_rows bigint, weight double"
    )


def logistic_fit_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the calibration and log loss of a logistic regression model for each weather group."""
    training_set = _load_full_training_set(spark, data_dir)
    return explain.evaluate_by_weather(fit_logistic(training_set), training_set.rows)


def weather_ablation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much weather features improve severity prediction over distance and duration alone."""
    training_set = _load_full_training_set(spark, data_dir)
    losses = (
        explain.min_log_loss_by_feature_set(training_set) if training_set.size else {}
    )
    rows = [(name, training_set.size, loss) for name, loss in losses.items()]
    return create_small_dataframe(
        spark, rows, "feature_set string, train_rows bigint, log_loss double"
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measures, weather groups and duration by feature importance in a 100-tree random forest."""
    importances = explain.feature_importances(
        fit_forest(_load_full_training_set(spark, data_dir))
    )
    rows = [
        (rank, feature, importance)
        for rank, (feature, importance) in enumerate(importances.items(), start=1)
    ]
    return create_small_dataframe(
        spark, rows, "place int, feature string, importance double"
    )


def balancing_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how oversampling affects precision and recall on a test set with the original class distribution."""
    return experiments.balancing_effect(load_training_history(spark, data_dir))


def sample_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a random forest learning curve, comparing samples of 1,000 to 100,000 rows with the full history."""
    return experiments.learning_curve(load_training_history(spark, data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest by training on earlier years and evaluating on the following year's accidents."""
    return experiments.backtest(
        load_training_history(
            spark, data_dir, F.year(parse_timestamp_ntz("start_time")).alias("year")
        )
    )
