"""Experiments on the training job's design: model comparison, class balancing, sample size and backtesting.

Each takes model input, materialises it once, and fits its models concurrently.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgauge.functions.chance import DEFAULT_SEED
from crashgauge.models.classifiers import SeverityModel
from crashgauge.models.scorecard import SCORECARD_COLUMNS, scorecard
from crashgauge.models.training import (
    STANDARD_MODELS,
    TrainingSet,
    fit_each,
    fit_forest,
    fit_logistic,
    fit_standard,
)
from crashgauge.operators.balancing import oversample
from crashgauge.operators.basics import row_count_column
from crashgauge.operators.ranking import area_under_steps, score_steps
from crashgauge.operators.sampling import sample_exactly
from crashgauge.operators.splits import ACCIDENT_KEY, split_train_test, with_split
from crashgauge.session import checkpoint, map_concurrently, create_small_dataframe
from crashgauge.sources.tables import scratch_table

SAMPLE_SIZES = (1_000, 10_000, 100_000)

_COPY_KEY = (*ACCIDENT_KEY, "copy_no")
_BACKTEST_SCHEMA = "test_year int, train_rows bigint, test_rows bigint, severe_rate double, mean_probability double, auc double"


def compare_standard_models(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit and evaluate the three standard models on the same train/test split."""
    train_df, test_df = split_train_test(with_split(scratch_table(rows), seed=seed))
    training = TrainingSet.of(train_df)
    models = fit_each(
        training, lambda kind: fit_standard(kind, training, seed), STANDARD_MODELS
    )
    return scorecard(models, test_df)


def balancing_effect(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit logistic regression with and without oversampling, and evaluate both on the same unmodified test set."""
    rows = scratch_table(rows)
    train_df, test_df = split_train_test(with_split(rows, seed=seed))

    def fit(variant: str) -> SeverityModel:
        if variant == "plain":
            return fit_logistic(TrainingSet.of(train_df))
        return fit_logistic(
            TrainingSet.of(
                scratch_table(oversample(train_df, seed=seed).rows(train_df)), _COPY_KEY
            )
        )

    return scorecard(
        map_concurrently(rows.sparkSession, fit, ["plain", "balanced"]), test_df
    ).select(
        F.col("model").alias("training_set"),
        row_count_column("input_rows", rows.count()),
        *SCORECARD_COLUMNS,
    )


def learning_curve(
    rows: DataFrame, sizes: Sequence[int] = SAMPLE_SIZES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the test ROC AUC of random forests fitted on nested samples and on the full training set."""
    rows = scratch_table(with_split(rows, seed=seed))
    train_df, test_df = split_train_test(rows)
    input_count, train_count = rows.select(
        F.count("*"), F.count_if(F.col("side") == "train")
    ).first()

    # Samples are nested, so only the largest has to be drawn from the full training set.
    subset_sizes = [size for size in sizes if size < train_count]
    pool_df = (
        checkpoint(sample_exactly(train_df, ACCIDENT_KEY, max(subset_sizes), seed))
        if subset_sizes
        else train_df
    )

    def fit(size: int) -> SeverityModel:
        sample_df = (
            sample_exactly(pool_df, ACCIDENT_KEY, size, seed)
            if size < train_count
            else train_df
        )
        return fit_forest(TrainingSet.of(sample_df), seed=seed)

    # Sizes that cover the full training set share one fitted model.
    actual_sizes = {
        **{str(size): min(size, train_count) for size in sizes},
        "all": train_count,
    }
    forests = map_concurrently(rows.sparkSession, fit, set(actual_sizes.values()))
    scorecard_df = scorecard(
        {name: forests[size] for name, size in actual_sizes.items()}, test_df
    )
    return scorecard_df.withColumnRenamed("model", "sample_name").select(
        "sample_name",
        row_count_column("input_rows", input_count),
        "train_rows",
        "test_rows",
        "auc",
    )


def backtest(rows: DataFrame) -> DataFrame:
    """For each ``year`` after the first, evaluate a logistic model trained on all earlier years.

    The mean probability and ROC AUC are null if the earlier years do not contain both classes.
    """
    spark, year = rows.sparkSession, F.col("year")
    rows = scratch_table(rows)

    def score_year(test_year: int) -> DataFrame:
        model = fit_logistic(TrainingSet.of(rows.filter(year < test_year)))
        return model.predict(rows.filter(year == test_year)).select(
            year.alias("test_year"),
            row_count_column("train_rows", model.encoding.row_count),
            F.lit(model.encoding.has_both_labels).alias("fitted"),
            "label",
            "score",
        )

    # Years have four digits, so the number of rows collected to the driver is bounded.
    test_years = sorted(row["year"] for row in rows.select(year).distinct().collect())[
        1:
    ]
    if not test_years:
        return create_small_dataframe(spark, [], _BACKTEST_SCHEMA)

    scored_df = reduce(
        DataFrame.union, map_concurrently(spark, score_year, test_years).values()
    )
    keys = ["test_year", "train_rows", "fitted"]
    fitted = F.col("fitted")
    count = F.col("positives") + F.col("negatives")
    return (
        score_steps(scored_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("test_rows"),
            (F.sum("positives") / F.sum(count)).alias("severe_rate"),
            F.when(fitted, F.sum(F.col("score") * count) / F.sum(count)).alias(
                "mean_probability"
            ),
            F.when(fitted, area_under_steps()).alias("auc"),
        )
        .drop("fitted")
    )
