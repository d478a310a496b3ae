"""Input loaders shared by the named queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from crashgauge.operators.basics import repartition_if_small
from crashgauge.operators.model_input import build_model_input
from crashgauge.sources.csv_files import write_lines
from crashgauge.sources.tables import load_table


def load_history_and_weather_groups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the ``accidents`` and ``weather_groups`` tables."""
    return load_table(spark, data_dir, "accidents"), load_table(
        spark, data_dir, "weather_groups"
    )


def load_new_reports_and_weather_groups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the ``new_accidents`` and ``weather_groups`` tables."""
    return load_table(spark, data_dir, "new_accidents"), load_table(
        spark, data_dir, "weather_groups"
    )


def usable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model input from historical accidents."""
    return build_model_input(*load_history_and_weather_groups(spark, data_dir))


def load_training_history(
    spark: SparkSession, data_dir: str, *extra_cols: Column
) -> DataFrame:
    """Build historical model input with ``extra_cols``, repartitioning small inputs so scoring uses all cores."""
    accidents, weather_groups = load_history_and_weather_groups(spark, data_dir)
    return build_model_input(
        repartition_if_small(accidents, "accident_id"),
        weather_groups,
        ["accident_id", *extra_cols],
    )


def load_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``accident_lines`` table, repartitioning small inputs so parsing uses all cores."""
    return repartition_if_small(
        load_table(spark, data_dir, "accident_lines"), "line_id"
    )


def restore_archived_csv(spark: SparkSession, data_dir: str, work_dir: str) -> str:
    """Write the archived lines as CSV files under ``work_dir`` and return the output path."""
    return write_lines(load_table(spark, data_dir, "accident_lines"), f"{work_dir}/csv")
