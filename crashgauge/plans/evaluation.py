"""Queries that evaluate the model runs in the score log."""

from pyspark.sql import DataFrame, SparkSession

from crashgauge.jobs.calibration import recalibrate
from crashgauge.models.tuning import STANDARD_GRID
from crashgauge.operators import confusion, ranking, score_log
from crashgauge.plans.inputs import load_history_and_weather_groups
from crashgauge.plans.shared_sql import (
    ENRICHED_HISTORY_SQL,
    LABELLED_SCORES_SQL,
    LOGGED_PREDICTIONS_SQL,
    OUTCOMES_AND_METRICS_SQL,
)
from crashgauge.sources.folders import create_scratch_folder
from crashgauge.sources.tables import load_table

_RUN_KEY = ["run_id"]


def _load_log_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "score_log"), load_table(
        spark, data_dir, "score_runs"
    )


def _load_log_and_holdout_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    log, runs = _load_log_and_runs(spark, data_dir)
    return log, score_log.get_holdout_runs(runs)


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_log.get_labelled_scores(load_table(spark, data_dir, "score_log"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full 2x2 confusion matrix for each run."""
    return confusion.unpivot_outcomes(
        score_log.count_outcomes_by_run(*_load_log_and_runs(spark, data_dir)), _RUN_KEY
    )


CONFUSION_MATRIX_SQL = f"""
SELECT run_id, label, prediction, count(score) AS row_count
FROM (SELECT run_id, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction FROM score_runs)
LEFT JOIN {LOGGED_PREDICTIONS_SQL} USING (run_id, label, prediction) GROUP BY ALL
"""


def classifier_metrics(
    spark: SparkSession, data_dir: str, swapped: bool = False
) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each run, with severe as the positive class."""
    return confusion.with_metrics(
        score_log.count_outcomes_by_run(*_load_log_and_runs(spark, data_dir)), swapped
    )


CLASSIFIER_METRICS_SQL = f"""
SELECT run_id, runs.model_name, {OUTCOMES_AND_METRICS_SQL}
FROM score_runs runs LEFT JOIN {LOGGED_PREDICTIONS_SQL} USING (run_id) GROUP BY run_id, runs.model_name
"""


def classifier_metrics_swapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics with label and prediction swapped, to reconcile results that were calculated that way."""
    return classifier_metrics(spark, data_dir, swapped=True)


CLASSIFIER_METRICS_SWAPPED_SQL = f"""
SELECT run_id, model_name, {OUTCOMES_AND_METRICS_SQL}
FROM score_runs
LEFT JOIN (SELECT run_id, prediction AS label, label AS prediction FROM {LOGGED_PREDICTIONS_SQL}) USING (run_id)
GROUP BY run_id, model_name
"""


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each holdout run's metrics."""
    predictions = score_log.get_logged_predictions(
        *_load_log_and_holdout_runs(spark, data_dir)
    )
    return confusion.bootstrap_intervals(
        confusion.count_outcomes(predictions, _RUN_KEY), _RUN_KEY
    )


def metrics_by_weather_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and classification metrics by holdout run and weather group."""
    tables = (
        *_load_log_and_holdout_runs(spark, data_dir),
        *load_history_and_weather_groups(spark, data_dir),
    )
    return confusion.with_metrics(score_log.count_outcomes_by_weather(*tables))


METRICS_BY_WEATHER_GROUP_SQL = f"""
SELECT run_id, weather_group, {OUTCOMES_AND_METRICS_SQL}
FROM {LOGGED_PREDICTIONS_SQL} JOIN (SELECT accident_id, weather_group FROM {ENRICHED_HISTORY_SQL}) USING (accident_id)
WHERE run_stage = 'holdout' GROUP BY run_id, weather_group
"""


def roc_area_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return ranking.roc_area(_load_labelled_scores(spark, data_dir), _RUN_KEY)


ROC_AREA_EXACT_SQL = f"""
SELECT run_id, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(label * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
      FROM {LABELLED_SCORES_SQL} WINDOW rising AS (PARTITION BY run_id ORDER BY score))
GROUP BY run_id
"""


def roc_area_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC AUC in a single pass using 1,000 score bins."""
    return ranking.binned_roc_area(_load_labelled_scores(spark, data_dir), _RUN_KEY)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each run's ROC and precision-recall curves."""
    return ranking.curve_points(_load_labelled_scores(spark, data_dir), _RUN_KEY)


ROC_CURVE_POINTS_SQL = f"""
SELECT DISTINCT run_id, dense_rank() OVER falling AS point_no, score AS cut,
       (sum(label) OVER falling)::BIGINT AS tp, (sum(1 - label) OVER falling)::BIGINT AS fp,
       tp / nullif(sum(label) OVER run, 0) AS recall, fp / nullif(sum(1 - label) OVER run, 0) AS false_positive_rate,
       tp / (tp + fp) AS "precision"
FROM {LABELLED_SCORES_SQL} WINDOW run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY score DESC)
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's average precision for the minority severe class, with the base rate for comparison."""
    return ranking.mean_precision(_load_labelled_scores(spark, data_dir), _RUN_KEY)


AVERAGE_PRECISION_SQL = f"""
SELECT run_id, avg(label) AS base_rate, avg(share) FILTER (label = 1) AS average_precision
FROM (SELECT *, avg(label) OVER (PARTITION BY run_id ORDER BY score DESC) AS share FROM {LABELLED_SCORES_SQL})
GROUP BY run_id
"""


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximizes F1 for the severe class in each run."""
    return ranking.best_f1_cut(_load_labelled_scores(spark, data_dir), _RUN_KEY)


BEST_F1_THRESHOLD_SQL = f"""
SELECT DISTINCT ON (run_id) run_id, cut, tp, fp, fn, 2 * tp / (2 * tp + fp + fn) AS f1
FROM (SELECT *, max(tp) OVER (PARTITION BY run_id) - tp AS fn FROM ({ROC_CURVE_POINTS_SQL}))
WHERE tp + fn > 0 ORDER BY f1 DESC, cut DESC
"""


def logged_grid_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the nine random forest hyperparameter combinations by mean ROC AUC across their logged folds."""
    return score_log.build_grid_leaderboard(
        *_load_log_and_runs(spark, data_dir), STANDARD_GRID.settings
    )


LOGGED_GRID_LEADERBOARD_SQL = f"""
SELECT num_trees, max_depth, count(auc) AS fold_count, avg(auc) AS mean_auc,
       (row_number() OVER (ORDER BY round(avg(auc), 9) DESC NULLS LAST, num_trees, max_depth))::INT AS place
FROM (SELECT num_trees, unnest([5, 10, 20]) AS max_depth FROM unnest([50, 100, 200]) AS sizes(num_trees))
LEFT JOIN (FROM score_runs JOIN ({ROC_AREA_EXACT_SQL}) USING (run_id) WHERE run_stage = 'fold')
    USING (num_trees, max_depth)
GROUP BY num_trees, max_depth
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed severe rates in ten bins per run."""
    return score_log.compute_calibration(*_load_log_and_runs(spark, data_dir))


SCORE_CALIBRATION_SQL = f"""
SELECT run_id, least(floor(10 * score), 9)::INT AS bin_no, count(*) AS row_count, avg(score) AS mean_score,
       avg(label) AS severe_rate, avg(pow(score - label, 2)) AS brier
FROM {LOGGED_PREDICTIONS_SQL} WHERE score_kind = 'probability' AND score BETWEEN 0 AND 1 GROUP BY run_id, bin_no
"""


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of each pair of holdout runs using McNemar's test on the accidents both scored."""
    return score_log.compare_runs(*_load_log_and_holdout_runs(spark, data_dir))


PAIRED_MODEL_COMPARISON_SQL = f"""
WITH kept AS (
    SELECT DISTINCT ON (run_id, accident_id) run_id, accident_id, label = prediction AS hit
    FROM {LOGGED_PREDICTIONS_SQL} WHERE run_stage = 'holdout' ORDER BY scored_at DESC, score DESC, severity DESC
)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit > b.hit) AS only_a_right, count(*) FILTER (a.hit < b.hit) AS only_b_right,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
       pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM kept a JOIN kept b ON a.accident_id = b.accident_id AND a.run_id < b.run_id GROUP BY run_a, run_b
"""


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each run's distinct scores to probabilities calibrated to the observed severe rates."""
    return recalibrate(
        load_table(spark, data_dir, "score_log"),
        create_scratch_folder(spark, "calibration"),
    )
