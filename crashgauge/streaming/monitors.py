"""Streaming aggregations that maintain small monitoring tables.

None uses a watermark, because late rows must always be counted. State is one row per grouping key; only the
unmapped weather monitor also keeps report ids, for deduplication.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgauge.functions.times import SECONDS_PER_DAY, as_utc, utc_date
from crashgauge.operators.confusion import count_outcomes, with_metrics
from crashgauge.operators.score_log import get_logged_predictions
from crashgauge.operators.weather import filter_unmapped
from crashgauge.operators.weather_effects import (
    get_labelled_accidents,
    with_valid_start,
)
from crashgauge.streaming.job import StreamJob, upsert_rows
from crashgauge.streaming.repeats import deduplicate_reports

LATE_THRESHOLD_MICROS = SECONDS_PER_DAY * 1_000_000


def daily_class_balance(
    accidents: DataFrame, weather_groups: DataFrame, folder: str
) -> StreamJob:
    """Count mild, severe and late-arriving (over 24 hours) accidents per start date and weather group."""
    label = F.col("label")
    delay_micros = F.unix_micros("received_at") - F.unix_micros(
        as_utc(F.col("started"))
    )
    counts_df = (
        with_valid_start(get_labelled_accidents(accidents, weather_groups))
        .groupBy(F.to_date("started").alias("start_date"), "weather_group")
        .agg(
            F.count_if(label == 0).alias("mild_count"),
            F.count_if(label == 1).alias("severe_count"),
            F.count_if(delay_micros > LATE_THRESHOLD_MICROS).alias("late_count"),
        )
    )
    return upsert_rows(counts_df, folder, ["start_date", "weather_group"])


def unmapped_weather(
    reports: DataFrame, weather_groups: DataFrame, folder: str
) -> StreamJob:
    """Track the report count and first and last arrival time of each condition missing from ``weather_groups``."""
    unmapped_df = filter_unmapped(reports, weather_groups).select(
        "accident_id", "weather_condition", "received_at"
    )
    condition_stats_df = (
        deduplicate_reports(unmapped_df)
        .groupBy("weather_condition")
        .agg(
            F.count("*").alias("report_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    return upsert_rows(condition_stats_df, folder, ["weather_condition"])


def daily_model_metrics(
    score_log: DataFrame, runs: DataFrame, folder: str
) -> StreamJob:
    """Compute confusion matrix counts and metrics per run and UTC scoring date."""
    key_columns = ["run_id", "score_date"]
    predictions_df = get_logged_predictions(score_log, runs).withColumn(
        "score_date", utc_date("scored_at")
    )
    return upsert_rows(
        with_metrics(count_outcomes(predictions_df, key_columns)), folder, key_columns
    )
