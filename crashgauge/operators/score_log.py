"""Evaluate models from the scores logged by their runs, without loading the models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashgauge.functions.metrics import OUTCOMES
from crashgauge.functions.severity import binary_label
from crashgauge.functions.values import is_finite
from crashgauge.operators.basics import broadcast_if_small
from crashgauge.operators.confusion import count_outcomes, sum_outcomes
from crashgauge.operators.ranking import roc_area
from crashgauge.operators.weather import with_weather_group
from crashgauge.session import create_small_dataframe

CALIBRATION_BINS = 10

# Round mean AUC to this many decimals when ranking, so that ties do not depend on floating-point summation order.
LEADERBOARD_DECIMALS = 9


def get_labelled_scores(score_log: DataFrame) -> DataFrame:
    """Return the logged rows that have a known severity and a finite score, with ``label`` added."""
    return score_log.filter(F.isnotnull("severity") & is_finite("score")).withColumn(
        "label", binary_label()
    )


def get_logged_predictions(score_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the labelled scores of the given runs; ``prediction`` is 1 if the score exceeds the run's threshold."""
    scores = get_labelled_scores(score_log).join(
        broadcast_if_small(runs.select("run_id", "threshold")), "run_id"
    )
    return scores.withColumn(
        "prediction", (F.col("score") > F.col("threshold")).cast("int")
    )


def get_holdout_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that scored the holdout test set."""
    return runs.filter("run_stage = 'holdout'")


def count_outcomes_by_run(score_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute confusion counts per run. Runs with no logged scores get zero counts."""
    outcomes = count_outcomes(get_logged_predictions(score_log, runs), ["run_id"])
    return (
        runs.select("run_id", "model_name")
        .join(outcomes, "run_id", "left")
        .fillna(0, list(OUTCOMES))
    )


def count_outcomes_by_weather(
    score_log: DataFrame,
    runs: DataFrame,
    accidents: DataFrame,
    weather_groups: DataFrame,
) -> DataFrame:
    """Compute confusion counts per run and weather group of the scored accident.

    Pre-aggregating limits the join input to one row per run and accident, however often the accident was scored.
    """
    predictions = get_logged_predictions(score_log, runs).filter(
        "accident_id IS NOT NULL"
    )
    weather = with_weather_group(accidents, weather_groups).select(
        "accident_id", "weather_group"
    )
    accident_outcomes = count_outcomes(predictions, ["accident_id", "run_id"])
    return sum_outcomes(
        accident_outcomes.join(weather, "accident_id"), ["run_id", "weather_group"]
    )


def compute_calibration(score_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the mean score, observed severe rate and Brier score per probability run and equal-width score bin."""
    score = F.col("score")
    bin_no = F.least(
        (CALIBRATION_BINS * score).cast("int"), F.lit(CALIBRATION_BINS - 1)
    )
    error = score - F.col("label")
    return (
        get_logged_predictions(score_log, runs.filter("score_kind = 'probability'"))
        .filter(score.between(0, 1))
        .groupBy("run_id", bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(score).alias("mean_score"),
            F.avg("label").alias("severe_rate"),
            F.avg(error * error).alias("brier"),
        )
    )


def build_grid_leaderboard(
    score_log: DataFrame, runs: DataFrame, param_grid: Sequence[tuple[int, int]]
) -> DataFrame:
    """Rank forest hyperparameters (trees, depth) by mean ROC AUC across folds; ties go to the smaller forest."""
    param_cols = ["num_trees", "max_depth"]
    folds = runs.filter("run_stage = 'fold'")
    fold_aucs = roc_area(get_logged_predictions(score_log, folds), ["run_id"]).join(
        broadcast_if_small(folds), "run_id"
    )
    # An unpartitioned window is safe here: it holds one row per hyperparameter combination.
    rank_window = Window.orderBy(
        F.round("mean_auc", LEADERBOARD_DECIMALS).desc_nulls_last(), *param_cols
    )
    return (
        create_small_dataframe(
            runs.sparkSession, param_grid, "num_trees int, max_depth int"
        )
        .join(fold_aucs, param_cols, "left")
        .groupBy(*param_cols)
        .agg(F.count("auc").alias("fold_count"), F.avg("auc").alias("mean_auc"))
        .withColumn("place", F.row_number().over(rank_window))
    )


def compare_runs(score_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute McNemar's statistic for each pair of runs, using the latest scores of the accidents that both scored.

    To avoid generating pairs per accident, accidents are first counted by their pattern of correct and incorrect runs.
    Only the distinct patterns, whose number depends on the runs alone, are exploded into pairs.
    """
    latest_is_correct = F.max_by(
        F.col("prediction") == F.col("label"),
        F.struct("scored_at", "score", "severity"),
    )
    patterns = (
        get_logged_predictions(score_log, runs)
        .filter("accident_id IS NOT NULL")
        .groupBy("accident_id", "run_id")
        .agg(latest_is_correct.alias("hit"))
        .groupBy("accident_id")
        .agg(F.sort_array(F.collect_list(F.struct("run_id", "hit"))).alias("pattern"))
        .groupBy("pattern")
        .count()
    )
    later_runs = F.slice("pattern", F.col("position") + 2, F.size("pattern"))
    pairs = patterns.select(
        "*", F.posexplode("pattern").alias("position", "a")
    ).withColumn("b", F.explode(later_runs))

    a = F.col("a.hit")
    b = F.col("b.hit")
    accident_count = F.col("count")
    cases = {
        "both_right": a & b,
        "only_a_right": a & ~b,
        "only_b_right": ~a & b,
        "both_wrong": ~a & ~b,
    }
    only_a = F.col("only_a_right")
    only_b = F.col("only_b_right")
    return (
        pairs.groupBy(
            F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")
        )
        .agg(
            *(
                F.sum(F.when(case, accident_count).otherwise(0)).alias(name)
                for name, case in cases.items()
            )
        )
        .withColumn("mcnemar", F.try_divide((only_a - only_b) ** 2, only_a + only_b))
    )
