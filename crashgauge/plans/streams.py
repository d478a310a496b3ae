"""Query plans that run the streaming jobs to completion by replaying archived tables in arrival order."""

import math

from pyspark.sql import DataFrame, SparkSession

from crashgauge.jobs.scoring import publish_models
from crashgauge.operators.basics import estimate_size_bytes
from crashgauge.plans.csv_intake import PARSED_LINES_SQL
from crashgauge.plans.inputs import (
    load_archived_lines,
    load_history_and_weather_groups,
    load_new_reports_and_weather_groups,
    load_training_history,
)
from crashgauge.plans.revisions import MERGE_ACCIDENT_UPDATES_SQL
from crashgauge.plans.shared_sql import (
    ENRICHED_HISTORY_SQL,
    LOGGED_PREDICTIONS_SQL,
    OUTCOMES_AND_METRICS_SQL,
    model_input_sql,
)
from crashgauge.schema import VERSION_COLUMNS
from crashgauge.session import get_shuffle_partitions
from crashgauge.sources.deliveries import replay_as_stream
from crashgauge.sources.folders import create_scratch_folder
from crashgauge.sources.tables import load_table
from crashgauge.streaming import intake, monitors, revisions

INPUT_BYTES_PER_STATE_PARTITION = 2**18


def _estimate_state_partitions(table: DataFrame) -> int:
    """Estimate the state partition count from the table size, since AQE cannot coalesce streaming state partitions."""
    target_partitions = math.ceil(
        estimate_size_bytes(table) / INPUT_BYTES_PER_STATE_PARTITION
    )
    return min(target_partitions, get_shuffle_partitions(table.sparkSession))


def stream_csv_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming CSV deliveries to the model input, processing each line exactly once."""
    work_dir = create_scratch_folder(spark, "stream")
    line_stream = replay_as_stream(
        load_archived_lines(spark, data_dir), "line_id", f"{work_dir}/inbox"
    )
    job = intake.csv_model_input(
        line_stream, load_table(spark, data_dir, "weather_groups"), work_dir
    )
    return job.catch_up().drop("file_name")


STREAM_CSV_MODEL_INPUT_SQL = "SELECT * FROM " + model_input_sql(
    f"(FROM {PARSED_LINES_SQL} WHERE status = 'accepted')", "line_id, report_id"
)


def stream_daily_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mild and severe accidents per day and weather group, updating the counts as late reports arrive."""
    work_dir = create_scratch_folder(spark, "stream")
    accidents, weather_groups = load_history_and_weather_groups(spark, data_dir)
    input_df = accidents.select(
        "severity", "start_time", "weather_condition", "received_at"
    )
    job = monitors.daily_class_balance(
        replay_as_stream(input_df, "received_at", f"{work_dir}/inbox"),
        weather_groups,
        work_dir,
    )
    return job.catch_up(_estimate_state_partitions(accidents))


STREAM_DAILY_CLASS_BALANCE_SQL = f"""
SELECT started_at::DATE AS start_date, weather_group, count(*) FILTER (label = 0) AS mild_count,
       count(*) FILTER (label = 1) AS severe_count,
       count(*) FILTER (epoch_us(received_at) > epoch_us(started_at + INTERVAL 24 HOURS)) AS late_count
FROM {ENRICHED_HISTORY_SQL} WHERE severity IS NOT NULL AND started_at IS NOT NULL GROUP BY ALL
"""


def stream_unmapped_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weather conditions in incoming reports that are missing from the weather group lookup table."""
    work_dir = create_scratch_folder(spark, "stream")
    reports, weather_groups = load_new_reports_and_weather_groups(spark, data_dir)
    input_df = reports.select("accident_id", "weather_condition", "received_at")
    job = monitors.unmapped_weather(
        replay_as_stream(input_df, "received_at", f"{work_dir}/inbox"),
        weather_groups,
        work_dir,
    )
    return job.catch_up(_estimate_state_partitions(reports))


STREAM_UNMAPPED_WEATHER_SQL = """
SELECT weather_condition, count(DISTINCT accident_id) AS report_count,
       make_timestamp(epoch_us(min(received_at))) AS first_seen, make_timestamp(epoch_us(max(received_at))) AS last_seen
FROM new_accidents ANTI JOIN weather_groups USING (weather_condition)
WHERE weather_condition IS NOT NULL GROUP BY weather_condition
"""


def stream_revised_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain accident counts per state and severity as revisions reclassify, add and withdraw reports."""
    work_dir = create_scratch_folder(spark, "stream")
    accidents = load_table(spark, data_dir, "accidents")
    updates = load_table(spark, data_dir, "accident_updates")
    input_df = updates.select(*VERSION_COLUMNS, "state_code", "severity", "received_at")
    return revisions.revised_severity_counts(
        accidents,
        replay_as_stream(input_df, "received_at", f"{work_dir}/inbox"),
        work_dir,
    ).catch_up()


STREAM_REVISED_SEVERITY_COUNTS_SQL = f"""
SELECT state_code, severity, count(*) AS row_count FROM ({MERGE_ACCIDENT_UPDATES_SQL}) GROUP BY ALL
"""


def stream_severity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming report once with a published logistic regression model trained on the history."""
    work_dir = create_scratch_folder(spark, "stream")
    publish_models(
        load_training_history(spark, data_dir), f"{work_dir}/published", ["logistic"]
    )
    reports, weather_groups = load_new_reports_and_weather_groups(spark, data_dir)
    report_stream = replay_as_stream(reports, "received_at", f"{work_dir}/inbox")
    job = intake.severity_scoring(
        report_stream, weather_groups, f"{work_dir}/published", work_dir
    )
    return job.catch_up(_estimate_state_partitions(reports))


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's daily confusion matrix and metrics from a stream of labelled scores."""
    work_dir = create_scratch_folder(spark, "stream")
    scores = load_table(spark, data_dir, "score_log")
    runs = load_table(spark, data_dir, "score_runs")
    job = monitors.daily_model_metrics(
        replay_as_stream(scores.drop("accident_id"), "scored_at", f"{work_dir}/inbox"),
        runs,
        work_dir,
    )
    return job.catch_up(_estimate_state_partitions(scores))


STREAM_MODEL_METRICS_SQL = f"""
SELECT run_id, make_timestamp(epoch_us(scored_at))::DATE AS score_date, {OUTCOMES_AND_METRICS_SQL}
FROM {LOGGED_PREDICTIONS_SQL} GROUP BY run_id, score_date
"""
