"""Common DataFrame helpers shared by the other operators."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgauge.session import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 8 * 2**20
MIN_SPLIT_BYTES = 4 * 2**20
MIN_PARTITION_BYTES = 2**19
MAX_COPIES_WITHOUT_SHUFFLE = 128
MAX_SKETCHING_TASKS = 16_384

CONTENT_HASH_COLUMNS = ("content_a", "content_b")


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a regular column's expression into every filter on it. Wrapping it in a generator prevents that.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(fields)))


def null_unless(
    rows: DataFrame, condition: Column, columns: Iterable[str]
) -> DataFrame:
    """Keep the values of ``columns`` where the condition is true, and set them to null elsewhere."""
    return rows.withColumns({name: F.when(condition, F.col(name)) for name in columns})


def row_count_column(name: str, count: int) -> Column:
    """Return a known row count as a bigint literal, matching the result type of ``F.count``."""
    return F.lit(count).cast("bigint").alias(name)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate from the input file sizes, without running a job; very large if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(
    rows: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``rows``, or of its upper bound ``bounded_by``, is small enough.

    Otherwise the join shuffles, and adaptive query execution handles skewed keys.
    """
    size_bytes = estimate_size_bytes(rows if bounded_by is None else bounded_by)
    return F.broadcast(rows) if size_bytes <= BROADCAST_LIMIT_BYTES else rows


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a table with too few input splits to use every core, ahead of expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    partitions = min(cores, size_bytes // MIN_PARTITION_BYTES)
    return (
        rows.repartition(partitions, key)
        if partitions > 2 * math.ceil(size_bytes / MIN_SPLIT_BYTES)
        else rows
    )


def coalesce_input_splits(rows: DataFrame) -> DataFrame:
    """Coalesce the input splits into at most ``MAX_SKETCHING_TASKS`` partitions, without a shuffle.

    Every task sends its quantile sketch to a single merge task, so this bounds the cost of the merge.
    """
    return rows.coalesce(MAX_SKETCHING_TASKS)


def first_row_per_partition(rows: DataFrame) -> DataFrame:
    """Return the first row of each partition. Each task stops reading after one row.

    This is the ``LocalLimit`` step of ``limit``, which the DataFrame API does not expose on its own.
    """
    spark = rows.sparkSession
    jvm_sql = spark._jvm.org.apache.spark.sql
    limit_expr = jvm_sql.catalyst.expressions.Literal(
        1, jvm_sql.types.DataTypes.IntegerType
    )
    plan = jvm_sql.catalyst.plans.logical.LocalLimit(
        limit_expr, rows._jdf.logicalPlan()
    )
    return DataFrame(jvm_sql.classic.Dataset.ofRows(spark._jsparkSession, plan), spark)


def with_content_hash(rows: DataFrame) -> DataFrame:
    """Add ``CONTENT_HASH_COLUMNS``: a 128-bit hash that identifies a row by its values, provided none is null."""
    return rows.select(
        "*",
        *(F.xxhash64(F.lit(name), "*").alias(name) for name in CONTENT_HASH_COLUMNS),
    )


def repeat_rows(
    rows: DataFrame, key: Sequence[str], num_copies: Column, largest: int
) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbering the copies from 1 in ``copy_no``.

    ``largest`` is the approximate maximum count and only affects the query plan. If it is high, copies are generated
    in chunks distributed across the cluster, so that a heavily repeated row does not skew a single task.
    """
    filtered_df = rows.filter(num_copies > 0)
    one = F.lit(1).cast("bigint")
    if largest <= MAX_COPIES_WITHOUT_SHUFFLE:
        return filtered_df.withColumn("copy_no", F.explode(F.sequence(one, num_copies)))
    chunk_size = max(MAX_COPIES_WITHOUT_SHUFFLE, math.isqrt(largest))
    chunk_start = F.col("_first")
    return (
        filtered_df.withColumn(
            "_first", F.explode(F.sequence(one, num_copies, F.lit(chunk_size)))
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), *key, "_first")
        .withColumn(
            "copy_no",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + (chunk_size - 1), num_copies)
                )
            ),
        )
        .drop("_first")
    )
