"""Map free-text weather conditions to a small set of weather groups."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgauge.operators.basics import broadcast_if_small
from crashgauge.operators.profiling import count_conditions
from crashgauge.schema import TABLE_SCHEMAS, to_ddl
from crashgauge.session import create_small_dataframe

UNKNOWN_GROUP = "Unknown"

# Default mapping from each weather group to its exact weather condition strings.
STANDARD_GROUPS = {
    "Clear/Fair": ("Clear", "Fair", "Fair / Windy", "N/A Precipitation"),
    "Cloudy": (
        "Cloudy",
        "Mostly Cloudy",
        "Partly Cloudy",
        "Overcast",
        "Cloudy / Windy",
        "Mostly Cloudy / Windy",
        "Partly Cloudy / Windy",
        "Scattered Clouds",
    ),
    "Rain": (
        "Light Rain",
        "Light Rain / Windy",
        "Rain",
        "Rain / Windy",
        "Heavy Rain",
        "Heavy Rain / Windy",
        "Drizzle",
        "Light Drizzle",
        "Light Drizzle / Windy",
        "Heavy Drizzle",
        "Drizzle and Fog",
        "Showers in the Vicinity",
        "Light Rain Shower",
    ),
    "Fog/Haze/Smoke": (
        "Fog",
        "Patches of Fog",
        "Fog / Windy",
        "Haze",
        "Haze / Windy",
        "Smoke",
        "Shallow Fog",
        "Smoke / Windy",
    ),
    "Thunderstorm": (
        "Thunder",
        "Thunder / Windy",
        "T-Storm",
        "T-Storm / Windy",
        "Heavy T-Storm",
        "Heavy T-Storm / Windy",
        "Thunder in the Vicinity",
        "Thunderstorms and Rain",
        "Thunder and Hail",
        "Light Rain with Thunder",
    ),
    "Snow/Ice/Freezing": (
        "Light Snow",
        "Snow",
        "Heavy Snow",
        "Heavy Snow / Windy",
        "Light Freezing Rain",
        "Light Snow / Windy",
        "Light Freezing Drizzle",
        "Wintry Mix",
        "Blowing Snow / Windy",
        "Snow / Windy",
        "Light Ice Pellets",
    ),
}


def standard_weather_groups(spark: SparkSession) -> DataFrame:
    """Return the default mapping as a lookup table, for callers that do not maintain their own."""
    rows = [
        (condition, group)
        for group, conditions in STANDARD_GROUPS.items()
        for condition in conditions
    ]
    return create_small_dataframe(spark, rows, to_ddl(TABLE_SCHEMAS["weather_groups"]))


def with_weather_group(reports: DataFrame, weather_groups: DataFrame) -> DataFrame:
    """Add ``weather_group`` by exact match, defaulting to Unknown for null or unmapped conditions."""
    joined_df = reports.join(
        broadcast_if_small(weather_groups), "weather_condition", "left"
    )
    return joined_df.fillna({"weather_group": UNKNOWN_GROUP})


def filter_unmapped(reports: DataFrame, weather_groups: DataFrame) -> DataFrame:
    """Return rows with a non-null weather condition that is missing from the lookup table."""
    non_null_df = reports.filter("weather_condition IS NOT NULL")
    return non_null_df.join(
        broadcast_if_small(weather_groups), "weather_condition", "left_anti"
    )


def suggest_groups(reports: DataFrame, weather_groups: DataFrame) -> DataFrame:
    """Count rows per unmapped condition and suggest a group by matching on lowercased ASCII letters only."""
    letters_only = F.regexp_replace("weather_condition", "[^A-Za-z]+", "")
    normalized_key = F.translate(letters_only, ascii_uppercase, ascii_lowercase).alias(
        "loose_form"
    )
    suggestions = weather_groups.groupBy(normalized_key).agg(
        F.min("weather_group").alias("suggested_group")
    )
    return (
        filter_unmapped(count_conditions(reports), weather_groups)
        .select("*", normalized_key)
        .join(
            broadcast_if_small(suggestions, bounded_by=weather_groups),
            "loose_form",
            "left",
        )
        .drop("loose_form")
    )
