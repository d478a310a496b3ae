"""Jobs that publish models and feature encodings fitted on the history, and jobs that apply them to new reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgauge.functions.chance import DEFAULT_SEED
from crashgauge.models.classifiers import SeverityModel, load_model, predict_each
from crashgauge.models.encoding import FeatureEncoding, fit_encoding
from crashgauge.models.training import (
    STANDARD_MODELS,
    TrainingSet,
    fit_each,
    fit_standard,
)
from crashgauge.operators.basics import null_unless
from crashgauge.operators.model_input import build_scoring_input
from crashgauge.session import map_concurrently
from crashgauge.sources.folders import new_version, require_version
from crashgauge.sources.tables import publish_table, scratch_table


def publish_encoding(model_input: DataFrame, output_dir: str) -> None:
    """Fit the weather encoding and feature scaling on the model input and save them."""
    with new_version(model_input.sparkSession, output_dir) as version_dir:
        fit_encoding(model_input).save(model_input.sparkSession, version_dir)


def encode_reports(
    reports: DataFrame, weather_groups: DataFrame, encoding_dir: str
) -> DataFrame:
    """Deduplicate scorable reports and compute their ``scaled`` feature vectors using the saved encoding."""
    spark = reports.sparkSession
    encoding = FeatureEncoding.load(spark, require_version(spark, encoding_dir))
    scorable_df = (
        build_scoring_input(reports, weather_groups).filter("scorable").distinct()
    )
    return scorable_df.select(
        "accident_id", "weather_group", encoding.array().alias("scaled")
    )


def publish_models(
    model_input: DataFrame,
    output_dir: str,
    model_names: Sequence[str] = STANDARD_MODELS,
    seed: int = DEFAULT_SEED,
) -> None:
    """Fit standard models on the full model input and save each with its feature encoding."""
    spark = model_input.sparkSession
    training_set = TrainingSet.of(scratch_table(model_input))
    with new_version(spark, output_dir) as version_dir:
        fit_each(
            training_set,
            lambda name: fit_standard(name, training_set, seed).save(
                spark, f"{version_dir}/{name}"
            ),
            model_names,
        )


def load_models(
    spark: SparkSession, models_dir: str, model_names: Sequence[str] = STANDARD_MODELS
) -> dict[str, SeverityModel]:
    """Load the latest models saved by ``publish_models``."""
    version_dir = require_version(spark, models_dir)
    return map_concurrently(
        spark, lambda name: load_model(spark, f"{version_dir}/{name}"), model_names
    )


def score_reports(
    reports: DataFrame,
    weather_groups: DataFrame,
    models_dir: str,
    output_dir: str,
    model_names: Sequence[str] = STANDARD_MODELS,
) -> DataFrame:
    """Deduplicate and score new reports with the saved models, then write and return the ``scores`` table.

    Accidents lacking finite numeric features or valid timestamps are kept, with ``scorable`` false and a null score.
    """
    models = load_models(reports.sparkSession, models_dir, model_names)
    scores_df = predict_each(
        models,
        build_scoring_input(reports, weather_groups).distinct(),
        ["accident_id", "scorable"],
    )
    masked_df = null_unless(scores_df, F.col("scorable"), ["score", "prediction"])
    return publish_table(
        masked_df.select("accident_id", "model", "scorable", "score", "prediction"),
        output_dir,
        "scores",
    )
