"""Build model input from reports: label, seven measures, weather group and duration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgauge.functions.severity import binary_label
from crashgauge.functions.times import duration_minutes, parse_timestamp_ntz
from crashgauge.functions.values import all_of, is_finite
from crashgauge.operators.basics import compute_once
from crashgauge.operators.weather import with_weather_group
from crashgauge.schema import (
    MEASURES,
    MODEL_COLUMNS,
    NUMERIC_FEATURES,
    REPORT_COLUMNS,
    require_columns,
)

_FEATURE_SOURCES = {
    name: REPORT_COLUMNS[name]
    for name in (*MEASURES, "start_time", "end_time", "weather_condition")
}


def _with_numeric_features(reports: DataFrame) -> DataFrame:
    require_columns(reports, _FEATURE_SOURCES, "reports")
    return compute_once(
        reports, duration_minutes=duration_minutes()
    ).withColumnsRenamed(MEASURES)


def with_features(reports: DataFrame, weather_groups: DataFrame) -> DataFrame:
    """Rename the measures to their feature names, and add the weather group and duration. No rows are dropped."""
    return with_weather_group(_with_numeric_features(reports), weather_groups)


def with_model_columns(reports: DataFrame, weather_groups: DataFrame) -> DataFrame:
    """Apply ``with_features`` and add the binary label."""
    require_columns(reports, {"severity": "int", **_FEATURE_SOURCES}, "reports")
    return with_features(reports, weather_groups).withColumn("label", binary_label())


def is_scorable() -> Column:
    """Return a predicate for ``with_features`` rows that have finite measures and valid timestamps."""
    return all_of([*map(is_finite, MEASURES.values()), F.isnotnull("duration_minutes")])


def is_usable() -> Column:
    """Return a predicate for scorable rows that also have the severity required for training."""
    return F.isnotnull("severity") & is_scorable()


def unusable_reason() -> Column:
    """Return the reason code of the first check a row fails, or null if the row is usable."""
    reason = F.when(F.isnull("severity"), "no_severity")
    for feature in MEASURES.values():
        reason = reason.when(~is_finite(feature), f"no_{feature}")
    time_reason = F.when(
        parse_timestamp_ntz("start_time").isNull(), "bad_start_time"
    ).otherwise("bad_end_time")
    return reason.when(F.isnull("duration_minutes"), time_reason)


def build_model_input(
    reports: DataFrame,
    weather_groups: DataFrame,
    keep: Sequence[Column | str] = ("accident_id",),
) -> DataFrame:
    """Select the ``keep`` and model columns for reports with a severity, finite measures and valid timestamps."""
    return (
        with_model_columns(reports, weather_groups)
        .filter(is_usable())
        .select(*keep, *MODEL_COLUMNS)
    )


def get_unusable_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that ``build_model_input`` filters out, with their original columns and a ``reason``."""
    unusable_df = (
        _with_numeric_features(reports)
        .withColumn("reason", unusable_reason())
        .filter("reason IS NOT NULL")
    )
    return unusable_df.drop("duration_minutes").toDF(*reports.columns, "reason")


def build_scoring_input(reports: DataFrame, weather_groups: DataFrame) -> DataFrame:
    """Return ``accident_id``, ``scorable`` and the features for unlabelled reports.

    Where ``scorable`` is false, numeric features are set to 0 so the model accepts the row; its prediction is ignored.
    """
    scorable = F.col("scorable")
    numeric_cols = (
        F.when(scorable, F.col(feature)).otherwise(0.0).alias(feature)
        for feature in NUMERIC_FEATURES
    )
    features_df = with_features(reports, weather_groups).withColumn(
        "scorable", is_scorable()
    )
    return features_df.select("accident_id", "scorable", "weather_group", *numeric_cols)
