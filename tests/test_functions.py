"""Test row-level functions against hand-computed values."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from crashgauge.functions.chance import random_bernoulli
from crashgauge.functions.metrics import log_loss
from crashgauge.functions.severity import (
    binary_label,
    is_valid_severity,
    severity_class,
)
from crashgauge.functions.times import (
    as_utc,
    duration_minutes,
    utc_date,
    parse_timestamp_ntz,
)
from crashgauge.functions.values import is_finite, is_present
from crashgauge.operators.weather import with_weather_group
from crashgauge.session import create_small_dataframe
from crashgauge.sources.tables import load_table
from tests.comparing import assert_rows
from tests.invented import EDGE_CASE_TIMES


def test_parses_only_valid_timestamps_in_expected_format(spark):
    valid_timestamps = {
        "2020-02-29 08:00:00": datetime(2020, 2, 29, 8),
        "2021-06-01 08:00:59.999999999": datetime(2021, 6, 1, 8, 0, 59),
        "2021-06-01 08:00:00+05:00": datetime(2021, 6, 1, 8),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "2021-11-07 01:30:00": datetime(2021, 11, 7, 1, 30),
        "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 59, 59),
    }
    df = create_small_dataframe(
        spark, [(text,) for text in EDGE_CASE_TIMES], "text string"
    )
    assert_rows(
        df.select("text", as_utc(parse_timestamp_ntz("text"))),
        [(text, valid_timestamps.get(text)) for text in EDGE_CASE_TIMES],
    )


def test_durations_are_signed_and_ignore_fractional_seconds_and_dst(spark):
    cases = [
        ("2020-01-01 00:00:00.900000000", "2020-01-01 00:00:30.500000000", 0.5),
        ("2020-01-01 05:00:00", "2020-01-01 04:00:00", -60.0),
        ("2021-03-14 01:00:00", "2021-03-14 04:00:00", 180.0),
        ("0001-01-01 00:00:00", "9999-12-31 00:00:00", 3_652_058 * 1440.0),
        ("2020-01-01 05:00:00", "junk", None),
    ]
    df = create_small_dataframe(
        spark, [case[:2] for case in cases], "start_time string, end_time string"
    )
    assert_rows(df.select("*", duration_minutes()), cases)


def test_utc_date_changes_at_utc_midnight(spark):
    instants = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 3, 1, tzinfo=UTC),
    ]
    df = create_small_dataframe(
        spark, [(instant,) for instant in instants], "instant timestamp"
    )
    assert_rows(
        df.select(utc_date("instant")), [(date(1969, 12, 31),), (date(2024, 3, 1),)]
    )


def test_non_mild_severity_has_label_one_and_unknown_severity_has_class_other(spark):
    cases = [
        (1, 0, "mild", True),
        (2, 0, "mild", True),
        (3, 1, "severe", True),
        (4, 1, "severe", True),
        (5, 1, "other", False),
        (None, 1, "other", None),
    ]
    df = create_small_dataframe(spark, [case[:1] for case in cases], "severity int")
    assert_rows(
        df.select("*", binary_label(), severity_class(), is_valid_severity()), cases
    )


def test_infinity_is_present_but_not_finite(spark):
    cases = [
        (0.0, True, True),
        (-math.inf, True, False),
        (math.nan, False, False),
        (None, False, False),
    ]
    df = create_small_dataframe(spark, [case[:1] for case in cases], "x double")
    assert_rows(df.select("x", is_present("x", "double"), is_finite("x")), cases)


def test_log_loss_stays_finite_for_large_margins(spark):
    cases = [
        (0.0, 1, math.log(2)),
        (5_000.0, 0, 5_000.0),
        (5_000.0, 1, 0.0),
        (-1.0, 1, math.log(1 + math.e)),
    ]
    df = create_small_dataframe(
        spark, [case[:2] for case in cases], "margin double, label int"
    )
    assert_rows(df.select("*", log_loss(F.col("margin"), F.col("label"))), cases)


def test_random_bernoulli_handles_probability_bounds(spark):
    counts_df = spark.range(1_000).select(
        *(
            F.count_if(random_bernoulli(probability, "test", 1, ["id"]))
            for probability in (0, 1)
        )
    )
    assert tuple(counts_df.first()) == (0, 1_000)
    with pytest.raises(ValueError, match="from 0 to 1"):
        random_bernoulli(1.5, "test", 1, ["id"])


def test_weather_grouping_requires_exact_match(spark, rule):
    cases = [
        ("N/A Precipitation", "Clear/Fair"),
        ("Drizzle and Fog", "Rain"),
        ("clear", "Unknown"),
        (None, "Unknown"),
    ]
    df = create_small_dataframe(
        spark, [case[:1] for case in cases], "weather_condition string"
    )
    assert_rows(with_weather_group(df, rule), cases)


def test_builtin_weather_mapping_matches_configured_table(spark, rule, small_dir):
    assert_rows(rule, load_table(spark, small_dir, "weather_groups"))
