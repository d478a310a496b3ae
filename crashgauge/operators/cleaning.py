"""Drop incomplete reports and measure the resulting data loss."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgauge.functions.severity import severity_class
from crashgauge.functions.times import parse_timestamp_ntz
from crashgauge.functions.values import all_of, is_present
from crashgauge.schema import REPORT_COLUMNS


def is_complete(df: DataFrame, columns: Collection[str] | None = None) -> Column:
    """Return a predicate for rows with no null or NaN in ``columns`` (all columns by default)."""
    dtypes = dict(df.dtypes)
    return all_of(is_present(name, dtypes[name]) for name in columns or dtypes)


def drop_incomplete(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Drop rows with missing values. Unlike with ``dropna``, the null checks are pushed down to the Parquet scan."""
    return df.filter(is_complete(df, columns))


def profile_missing_values(reports: DataFrame) -> DataFrame:
    """For each report column, count the rows where it is missing and those where it is the only missing value."""
    missing_flags = reports.select(
        *(
            (~is_present(name, dtype)).alias(name)
            for name, dtype in REPORT_COLUMNS.items()
        )
    )
    missing_per_row = sum(F.col(name).cast("int") for name in REPORT_COLUMNS)
    one_missing = F.col("one_gap")
    row_count = F.count("*")
    column_stats = (
        F.struct(
            F.lit(name),
            F.count_if(name),
            F.count_if(F.col(name) & one_missing),
            row_count,
        )
        for name in REPORT_COLUMNS
    )
    return (
        missing_flags.withColumn("one_gap", missing_per_row == 1)
        .select(F.array(*column_stats).alias("columns"))
        .select(
            F.inline("columns").alias(
                "column_name", "missing_count", "sole_cause_count", "row_count"
            )
        )
        .withColumn("missing_share", F.try_divide("missing_count", "row_count"))
        .drop("row_count")
    )


def summarize_cleaning_loss(reports: DataFrame) -> DataFrame:
    """Count all reports and those retained by ``drop_incomplete``, per year and severity class."""
    return (
        reports.groupBy(
            F.year(parse_timestamp_ntz("start_time")).alias("start_year"),
            severity_class().alias("severity_class"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_complete(reports)).alias("kept_count"),
        )
        .withColumn("kept_share", F.col("kept_count") / F.col("row_count"))
    )
