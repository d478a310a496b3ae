"""Append-only ingestion and scoring streams that write one row per incoming line or report."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgauge.models.classifiers import load_model
from crashgauge.operators.basics import compute_once, null_unless
from crashgauge.operators.model_input import (
    build_scoring_input,
    unusable_reason,
    with_model_columns,
)
from crashgauge.operators.records import origin_columns, parse_lines
from crashgauge.schema import MODEL_COLUMNS
from crashgauge.sources.folders import get_or_create_version, require_version
from crashgauge.streaming.job import StreamJob, append_rows
from crashgauge.streaming.repeats import deduplicate_reports


def csv_model_input(
    lines: DataFrame, weather_groups: DataFrame, folder: str
) -> StreamJob:
    """Append usable CSV records to the model input and quarantine the rest.

    Both outputs are partitions of the same sink, so each record is parsed once and committed to exactly one of them.
    """
    output_columns = [*origin_columns(lines), "report_id", *MODEL_COLUMNS]
    parsed_df = (
        parse_lines(lines)
        .filter("status != 'skipped'")
        .withColumnRenamed("reason", "rejection")
    )
    validated_df = compute_once(
        with_model_columns(parsed_df, weather_groups),
        reason=F.coalesce("rejection", unusable_reason()),
    )
    is_quarantined = F.isnotnull("reason")
    destination = (
        F.when(is_quarantined, "quarantine")
        .otherwise("model_input")
        .alias("destination")
    )
    line_text = F.when(is_quarantined, F.col("line_text")).alias("line_text")
    routed_df = validated_df.select(
        *output_columns, "reason", "bad_field", line_text, destination
    )
    job = append_rows(routed_df, folder, ["destination"])
    return replace(
        job,
        result=lambda: job.result()
        .filter("destination = 'model_input'")
        .select(*output_columns),
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines quarantined by ``csv_model_input``, each with its ``reason``."""
    quarantined_df = spark.read.parquet(f"{folder}/table").filter(
        "destination = 'quarantine'"
    )
    return quarantined_df.drop("destination", *MODEL_COLUMNS)


def severity_scoring(
    reports: DataFrame, weather_groups: DataFrame, models_dir: str, folder: str
) -> StreamJob:
    """Score each accident once with the logistic model published in ``models_dir``.

    The first run copies the model into the job's folder, so a resumed stream uses the same model even after retraining.
    """
    spark = reports.sparkSession

    def copy_model(version_dir: str) -> None:
        load_model(spark, f"{require_version(spark, models_dir)}/logistic").save(
            spark, version_dir
        )

    model = load_model(
        spark, get_or_create_version(spark, f"{folder}/model", copy_model)
    )
    scored_df = model.predict(build_scoring_input(reports, weather_groups)).select(
        "accident_id", "scorable", F.col("score").alias("probability"), "prediction"
    )
    masked_df = null_unless(scored_df, F.col("scorable"), ["probability", "prediction"])
    return append_rows(deduplicate_reports(masked_df), folder)
