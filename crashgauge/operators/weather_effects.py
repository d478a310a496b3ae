"""Descriptive statistics on how accident severity and duration vary with weather.

Window functions in this module run over rows already aggregated by weather group, so partition size depends on the
number of groups and months rather than the number of accidents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from crashgauge.functions.severity import binary_label
from crashgauge.functions.times import duration_minutes, parse_timestamp_ntz
from crashgauge.operators.basics import broadcast_if_small, compute_once
from crashgauge.operators.model_input import build_model_input
from crashgauge.operators.ordered import (
    median,
    percentile,
    cumulative_value_counts,
    with_running_totals,
)
from crashgauge.operators.weather import with_weather_group
from crashgauge.session import checkpoint

DURATION_PERCENTILES = (50, 90, 99)
TRAILING_MONTHS = 12


def get_labelled_accidents(
    accidents: DataFrame, weather_groups: DataFrame
) -> DataFrame:
    """Filter to accidents with a non-null severity and add ``label`` and ``weather_group``."""
    labelled_df = accidents.filter("severity IS NOT NULL").withColumn(
        "label", binary_label()
    )
    return with_weather_group(labelled_df, weather_groups)


def with_valid_start(accidents: DataFrame) -> DataFrame:
    """Parse ``start_time`` into ``started`` and drop rows where it is missing or invalid."""
    return compute_once(accidents, started=parse_timestamp_ntz("start_time")).filter(
        "started IS NOT NULL"
    )


def _severe_count_aggregates() -> list[Column]:
    return [F.count("*").alias("row_count"), F.sum("label").alias("severe_count")]


def _count_severe(labelled_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return labelled_df.groupBy(*group_cols).agg(*_severe_count_aggregates())


def _pooled_rate(window: WindowSpec) -> Column:
    return F.sum("severe_count").over(window) / F.sum("row_count").over(window)


def compute_severe_rates(accidents: DataFrame, weather_groups: DataFrame) -> DataFrame:
    """Compute each weather group's severe rate and its lift over the overall rate."""
    return (
        _count_severe(
            get_labelled_accidents(accidents, weather_groups), "weather_group"
        )
        .withColumn("severe_rate", F.col("severe_count") / F.col("row_count"))
        .withColumn(
            "lift", F.try_divide("severe_rate", _pooled_rate(Window.partitionBy()))
        )
    )


def compute_duration_quantiles(
    accidents: DataFrame, weather_groups: DataFrame
) -> DataFrame:
    """Compute the mean and exact percentiles of duration by weather group and label."""
    group_cols = ["weather_group", "label"]
    durations = compute_once(
        get_labelled_accidents(accidents, weather_groups), minutes=duration_minutes()
    )
    return (
        cumulative_value_counts(
            durations.filter("minutes IS NOT NULL"), group_cols, "minutes"
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum(F.col("minutes") * F.col("rows")) / F.sum("rows")).alias(
                "mean_minutes"
            ),
            *(
                percentile("minutes", percent).alias(f"p{percent}")
                for percent in DURATION_PERCENTILES
            ),
        )
    )


def compute_chi_square_by_state(
    accidents: DataFrame, weather_groups: DataFrame
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between weather group and label for each state."""
    labelled_df = get_labelled_accidents(accidents, weather_groups).filter(
        "state_code IS NOT NULL"
    )
    rate = F.col("state_rate")
    expected = F.col("row_count") * rate
    # Combined contribution of a group's two contingency table cells. Null if the state has only one class.
    chi_square_term = F.try_divide(
        (F.col("severe_count") - expected) ** 2, expected * (1 - rate)
    )
    degrees_of_freedom = F.greatest(F.count(chi_square_term) - 1, F.lit(0)).cast("int")
    return (
        _count_severe(labelled_df, "state_code", "weather_group")
        .withColumn("state_rate", _pooled_rate(Window.partitionBy("state_code")))
        .groupBy("state_code")
        .agg(
            F.sum("row_count").alias("row_count"),
            degrees_of_freedom.alias("freedom"),
            F.when(degrees_of_freedom > 0, F.sum(chi_square_term)).alias("chi_square"),
        )
        .withColumn("cramers_v", F.sqrt(F.col("chi_square") / F.col("row_count")))
    )


def compute_monthly_trend(accidents: DataFrame, weather_groups: DataFrame) -> DataFrame:
    """Compute monthly and pooled trailing 12-month severe rates (current month included) per weather group."""
    valid_df = with_valid_start(get_labelled_accidents(accidents, weather_groups))
    counts = _count_severe(
        valid_df,
        "weather_group",
        F.trunc(F.to_date("started"), "month").alias("month_start"),
    )
    trailing_window = (
        Window.partitionBy("weather_group")
        .orderBy(F.year("month_start") * 12 + F.month("month_start"))
        .rangeBetween(1 - TRAILING_MONTHS, Window.currentRow)
    )
    rates = {
        "severe_rate": F.col("severe_count") / F.col("row_count"),
        "trailing_rate": _pooled_rate(trailing_window),
    }
    return counts.withColumns(rates).drop("severe_count")


def compute_city_risk(accidents: DataFrame, weather_groups: DataFrame) -> DataFrame:
    """Compute each city's weather-adjusted risk ratio (observed / expected severe accidents) and median duration."""
    city_keys = ["state_code", "city"]
    has_city_keys = F.isnotnull("state_code") & F.isnotnull("city")
    dimensions = ["weather_group", "duration_minutes"]
    # Use grouping sets to count each city's rows by weather group and by duration in a single scan.
    counts = checkpoint(
        build_model_input(accidents, weather_groups, keep=city_keys)
        .groupingSets(
            [[*city_keys, dimension] for dimension in dimensions],
            *city_keys,
            *dimensions,
        )
        .agg(*_severe_count_aggregates())
    )

    weather_counts = counts.filter("weather_group IS NOT NULL")
    rates = weather_counts.groupBy("weather_group").agg(
        (F.sum("severe_count") / F.sum("row_count")).alias("rate")
    )
    city_risk_df = (
        weather_counts.filter(has_city_keys)
        .join(broadcast_if_small(rates, bounded_by=weather_groups), "weather_group")
        .groupBy(*city_keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("severe_count").alias("severe_count"),
            F.sum(F.col("row_count") * F.col("rate")).alias("expected_count"),
        )
        .withColumn("risk_ratio", F.try_divide("severe_count", "expected_count"))
    )

    duration_counts = counts.filter(
        has_city_keys & F.isnull("weather_group")
    ).withColumnRenamed("row_count", "rows")
    cumulative_df = with_running_totals(
        duration_counts.select(*city_keys, "duration_minutes", "rows"),
        city_keys,
        ["duration_minutes"],
        ["rows"],
    )
    return city_risk_df.join(
        cumulative_df.groupBy(*city_keys).agg(
            median("duration_minutes").alias("median_minutes")
        ),
        city_keys,
    )
