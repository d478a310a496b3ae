"""Index free text by frequency. Unlike ``StringIndexer``, the vocabulary stays in a DataFrame and can be any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashgauge.operators.basics import BROADCAST_LIMIT_BYTES
from crashgauge.operators.ordered import with_running_totals
from crashgauge.operators.profiling import count_conditions
from crashgauge.session import checkpoint

ROW_OVERHEAD_BYTES = 32
MAX_HOT_SPELLINGS = 10_000

_SPELLING_COLUMN = "weather_condition"


def _row_bytes() -> Column:
    return F.octet_length(_SPELLING_COLUMN) + ROW_OVERHEAD_BYTES


def most_frequent_spellings(reports: DataFrame, byte_limit: int) -> DataFrame:
    """Return the most frequent weather condition spellings whose combined size fits within ``byte_limit``."""
    order_cols = (F.desc("row_count"), F.col(_SPELLING_COLUMN))
    top_df = (
        count_conditions(reports.filter(_row_bytes() <= byte_limit))
        .orderBy(*order_cols)
        .limit(MAX_HOT_SPELLINGS)
    )
    cumulative_bytes = F.sum(_row_bytes()).over(Window.orderBy(*order_cols))
    return (
        top_df.withColumn("bytes", cumulative_bytes)
        .filter(F.col("bytes") <= byte_limit)
        .select(_SPELLING_COLUMN)
    )


def _join_large_vocabulary(
    reports: DataFrame, vocabulary: DataFrame, broadcast_limit: int
) -> DataFrame:
    """Left join reports to the vocabulary, broadcasting the most frequent join keys to avoid shuffle skew."""
    reports = checkpoint(reports)
    non_null_df = reports.filter(F.isnotnull(_SPELLING_COLUMN))
    hot_keys = F.broadcast(
        checkpoint(
            most_frequent_spellings(non_null_df, broadcast_limit).join(
                vocabulary, _SPELLING_COLUMN, "left"
            )
        )
    )
    return (
        non_null_df.join(hot_keys, _SPELLING_COLUMN)
        .unionByName(
            non_null_df.join(hot_keys, _SPELLING_COLUMN, "left_anti").join(
                vocabulary, _SPELLING_COLUMN, "left"
            )
        )
        .unionByName(
            reports.filter(F.isnull(_SPELLING_COLUMN)), allowMissingColumns=True
        )
    )


def index_conditions(
    history: DataFrame,
    new_reports: DataFrame,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Index each new accident's weather condition using a vocabulary built from ``history``.

    The k distinct values are indexed from 0 by descending frequency, then code point. Null and unseen values get k.
    """
    spellings = checkpoint(
        count_conditions(history.filter(F.isnotnull(_SPELLING_COLUMN))).withColumn(
            "spellings", F.lit(1)
        )
    )
    vocab_size, size_bytes = spellings.select(F.count("*"), F.sum(_row_bytes())).first()
    vocabulary = with_running_totals(
        spellings, [], [F.desc("row_count"), _SPELLING_COLUMN], ["spellings"]
    ).select(
        _SPELLING_COLUMN, (F.col("spellings_so_far") - 1).cast("int").alias("number")
    )

    reports = new_reports.select("accident_id", _SPELLING_COLUMN).distinct()
    if (size_bytes or 0) <= broadcast_limit:
        indexed_df = reports.join(F.broadcast(vocabulary), _SPELLING_COLUMN, "left")
    else:
        indexed_df = _join_large_vocabulary(reports, vocabulary, broadcast_limit)
    return indexed_df.select(
        "accident_id",
        _SPELLING_COLUMN,
        F.coalesce("number", F.lit(vocab_size)).alias("condition_index"),
        F.isnotnull("number").alias("seen"),
    )
