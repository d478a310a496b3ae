"""Helpers for comparing DataFrames regardless of row order."""

import math
from datetime import UTC, datetime

import duckdb

from crashgauge.schema import TABLE_SCHEMAS


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, converting timestamps to naive UTC datetimes."""

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(to_naive_utc, row.values())) for row in df.toArrow().to_pylist()]


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(found, expected):
    if isinstance(found, (tuple, list)):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and expected is not None:
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows (tuples or a DataFrame), within floating-point tolerance."""
    found_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(
        expected if isinstance(expected, list) else collect_rows(expected),
        key=_sort_key,
    )
    for row, expected_row in zip(found_rows, expected_rows, strict=False):
        assert _values_match(
            row, expected_row
        ), f"found {repr(row)[:600]}\nexpected {repr(expected_row)[:600]}"
    assert len(found_rows) == len(
        expected_rows
    ), f"found {len(found_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the columns and rows that DuckDB returns for ``sql`` over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert (
            df.columns == expected.columns
        ), f"found {df.columns}, expected {expected.columns}"
        assert_rows(df, expected.fetchall())


def assert_binomial(found, trials, probability):
    """Assert that a count is within 4.5 standard deviations, plus one, of the binomial mean."""
    tolerance = 4.5 * math.sqrt(trials * probability * (1 - probability)) + 1
    assert (
        abs(found - trials * probability) <= tolerance
    ), f"found {found}, expected {trials * probability:.1f} ± {tolerance:.1f}"


def shuffle_rows(df):
    """Return the same rows with different partitioning and ordering."""
    return df.repartition(5).sortWithinPartitions(df.columns[0], ascending=False)
