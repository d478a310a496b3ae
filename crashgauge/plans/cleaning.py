"""Queries that profile and clean historical accident data and build the model input table."""

from pyspark.sql import DataFrame, SparkSession

from crashgauge.jobs.ingest import build_model_input
from crashgauge.operators import cleaning, profiling, weather
from crashgauge.operators.model_input import get_unusable_reports
from crashgauge.plans.inputs import load_history_and_weather_groups
from crashgauge.plans.shared_sql import (
    ENRICHED_HISTORY_SQL,
    IS_COMPLETE_SQL,
    LABEL_SQL,
    USABLE_HISTORY_SQL,
    missing_sql,
)
from crashgauge.schema import MEASURES, REPORT_COLUMNS
from crashgauge.sources.folders import create_scratch_folder
from crashgauge.sources.tables import load_table


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the accidents table after dropping incomplete rows."""
    return profiling.table_shape(complete_accidents(spark, data_dir))


DATASET_SHAPE_SQL = f"""
SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE accidents))::INT AS column_count
FROM accidents WHERE {IS_COMPLETE_SQL}
"""


def preview_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five complete accidents, ordered by ID."""
    return (
        complete_accidents(spark, data_dir)
        .drop("received_at")
        .orderBy("accident_id")
        .limit(profiling.PREVIEW_ROWS)
    )


PREVIEW_HEAD_SQL = f"SELECT * EXCLUDE (received_at) FROM accidents WHERE {IS_COMPLETE_SQL} ORDER BY accident_id LIMIT 5"


def complete_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accidents with no missing values in any column."""
    return cleaning.drop_incomplete(load_table(spark, data_dir, "accidents"))


COMPLETE_ACCIDENTS_SQL = f"""
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM accidents WHERE {IS_COMPLETE_SQL}
"""


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values to show which columns cause the most rows to be dropped as incomplete."""
    return cleaning.profile_missing_values(load_table(spark, data_dir, "accidents"))


MISSING_VALUE_PROFILE_SQL = f"""
WITH cells AS (
    SELECT accident_id, unnest({list(REPORT_COLUMNS)}) AS column_name,
           unnest([{", ".join(map(missing_sql, REPORT_COLUMNS))}]) AS missing
    FROM accidents
), counted AS (
    SELECT *, sum(missing::INT) OVER (PARTITION BY accident_id) AS gaps FROM cells
)
SELECT column_name, count(*) FILTER (missing) AS missing_count,
       count(*) FILTER (missing AND gaps = 1) AS sole_cause_count, avg(missing::INT) AS missing_share
FROM unnest({list(REPORT_COLUMNS)}) AS names(column_name) LEFT JOIN counted USING (column_name) GROUP BY column_name
"""


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row retention by year and severity class after dropping incomplete accidents."""
    return cleaning.summarize_cleaning_loss(load_table(spark, data_dir, "accidents"))


CLEANING_LOSS_REPORT_SQL = f"""
SELECT year(started_at)::INT AS start_year,
       CASE WHEN severity IN (1, 2) THEN 'mild' WHEN severity IN (3, 4) THEN 'severe' ELSE 'other' END
           AS severity_class,
       count(*) AS row_count, count(*) FILTER ({IS_COMPLETE_SQL}) AS kept_count, kept_count / row_count AS kept_share
FROM {ENRICHED_HISTORY_SQL} GROUP BY start_year, severity_class
"""


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete accidents by severity level to show the class imbalance before sampling."""
    return profiling.count_severities(complete_accidents(spark, data_dir))


SEVERITY_COUNTS_SQL = f"""
SELECT severity, count(*) AS row_count FROM accidents WHERE {IS_COMPLETE_SQL} GROUP BY severity ORDER BY severity
"""


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all historical accidents by binary label."""
    return profiling.count_labels(load_table(spark, data_dir, "accidents"))


LABEL_COUNTS_SQL = f"""
SELECT {LABEL_SQL} AS label, count(*) AS row_count,
       count(*) FILTER (severity IS NULL OR severity NOT BETWEEN 1 AND 4) AS doubtful_count
FROM accidents GROUP BY label
"""


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each report column's cardinality to distinguish categorical columns from free text."""
    return profiling.estimate_distinct(load_table(spark, data_dir, "accidents"))


def distinct_weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical accidents by raw weather condition."""
    return profiling.count_conditions(load_table(spark, data_dir, "accidents"))


DISTINCT_WEATHER_CONDITIONS_SQL = (
    "SELECT weather_condition, count(*) AS row_count FROM accidents GROUP BY ALL"
)


def weather_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each accident to its weather group."""
    enriched_df = weather.with_weather_group(
        *load_history_and_weather_groups(spark, data_dir)
    )
    return enriched_df.select("accident_id", "weather_condition", "weather_group")


WEATHER_GROUPING_SQL = (
    f"SELECT accident_id, weather_condition, weather_group FROM {ENRICHED_HISTORY_SQL}"
)


def unmapped_weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped weather conditions and suggest groups for spelling variants of mapped ones."""
    return weather.suggest_groups(*load_history_and_weather_groups(spark, data_dir))


UNMAPPED_WEATHER_CONDITIONS_SQL = """
SELECT a.weather_condition, count(*) AS row_count,
       (SELECT min(g.weather_group) FROM weather_groups g
        WHERE lower(regexp_replace(g.weather_condition, '[^A-Za-z]', '', 'g'))
            = lower(regexp_replace(a.weather_condition, '[^A-Za-z]', '', 'g'))) AS suggested_group
FROM accidents a ANTI JOIN weather_groups USING (weather_condition)
WHERE a.weather_condition IS NOT NULL GROUP BY a.weather_condition
"""


def accident_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident's parsed start and end timestamps and its duration in minutes."""
    return profiling.parsed_times(load_table(spark, data_dir, "accidents"))


ACCIDENT_DURATIONS_SQL = f"SELECT accident_id, started_at, ended_at, duration_minutes FROM {ENRICHED_HISTORY_SQL}"


def time_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each provider's timestamp quality issues that affect the duration feature."""
    return profiling.time_quality(load_table(spark, data_dir, "accidents"))


TIME_QUALITY_REPORT_SQL = f"""
SELECT provider, count(*) AS row_count, count(*) FILTER (start_time IS NULL OR end_time IS NULL) AS missing_time,
       count(*) FILTER (duration_minutes IS NULL) - missing_time AS malformed_time,
       count(*) FILTER (ended_at < started_at) AS negative_duration,
       count(*) FILTER (ended_at = started_at) AS zero_duration,
       count(*) FILTER (ended_at > started_at) AS positive_duration, max(duration_minutes) AS max_minutes
FROM {ENRICHED_HISTORY_SQL} GROUP BY provider
"""


def model_input_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table shared by all models: label, seven measures, weather group and duration."""
    return build_model_input(
        *load_history_and_weather_groups(spark, data_dir),
        create_scratch_folder(spark, "model-input"),
    )


MODEL_INPUT_TABLE_SQL = f"SELECT * FROM {USABLE_HISTORY_SQL}"


def unusable_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accidents excluded from the model input, each with its first failed validation check."""
    return get_unusable_reports(load_table(spark, data_dir, "accidents")).select(
        "accident_id", "provider", "reason"
    )


UNUSABLE_ACCIDENTS_SQL = f"""
SELECT accident_id, provider,
       CASE WHEN severity IS NULL THEN 'no_severity'
            {" ".join(f"WHEN isfinite({column}) IS NOT TRUE THEN 'no_{name}'" for column, name in MEASURES.items())}
            WHEN started_at IS NULL THEN 'bad_start_time' WHEN ended_at IS NULL THEN 'bad_end_time' END AS reason
FROM {ENRICHED_HISTORY_SQL} WHERE reason IS NOT NULL
"""
