"""Timestamp helpers for accident reports. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches yyyy-MM-dd HH:mm:ss, excluding the invalid year 0000.
TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
TIME_LENGTH = 19
SECONDS_PER_DAY = 86_400


def parse_timestamp_ntz(text: Column | str) -> Column:
    """Parse a leading yyyy-MM-dd HH:mm:ss as ``timestamp_ntz``, returning null if it is malformed or invalid.

    Trailing characters, such as fractional seconds, are ignored.
    """
    is_well_formed = F.rlike(text, F.lit(rf"\A{TIME_PATTERN}"))
    return F.when(
        is_well_formed, F.substring(text, 1, TIME_LENGTH).try_cast("timestamp_ntz")
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Return the signed difference between two wall-clock times in fractional minutes, at whole-second precision."""
    return (end - start).cast("bigint") / 60


def duration_minutes(
    start_text: Column | str = "start_time", end_text: Column | str = "end_time"
) -> Column:
    """Return the minutes between two timestamp strings, or null if either is invalid."""
    return minutes_between(
        parse_timestamp_ntz(start_text), parse_timestamp_ntz(end_text)
    )


def as_utc(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    since_epoch = timestamp_ntz - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(since_epoch.cast("decimal(18, 6)"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
