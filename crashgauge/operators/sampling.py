"""Exact-size uniform sampling, with and without replacement.

``DataFrame.sample`` returns an approximate size and depends on partitioning. These samples depend only on the seed
and the row keys, which must be unique and non-null.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from crashgauge.functions.chance import (
    DEFAULT_SEED,
    RANDOM_BITS,
    random_below,
    random_bits,
)
from crashgauge.reporting import log
from crashgauge.session import create_small_dataframe

HISTOGRAM_BITS = 12
MAX_SORT_ROWS = 50_000
POOL_BUCKETS = 2**14
DRAWS_PER_TASK = 20_000_000


def histogram(df: DataFrame, bin_number: Column) -> dict[int | None, int]:
    """Count the rows per value of an expression with bounded cardinality."""
    counts = df.groupBy(bin_number.alias("bin")).count().toArrow()
    return dict(
        zip(counts["bin"].to_pylist(), counts["count"].to_pylist(), strict=True)
    )


def _find_nth_by_priority(candidates: DataFrame, rank: int) -> Row | None:
    """Return the row at the 1-based ``rank`` in priority order, or None if there are too few rows.

    Each pass narrows the search to one histogram bin (radix select), until few enough candidates remain to sort.
    """
    shift = RANDOM_BITS
    while True:
        shift = max(shift - HISTOGRAM_BITS, 0)
        leading_bits = F.shiftright("_priority", shift)
        counts = histogram(candidates, leading_bits)
        for bin_number in sorted(counts):
            if rank <= counts[bin_number]:
                break
            rank -= counts[bin_number]
        else:
            return None
        candidates = candidates.filter(leading_bits == bin_number)
        if counts[bin_number] <= MAX_SORT_ROWS or shift == 0:
            return candidates.orderBy(*candidates.columns).offset(rank - 1).first()


def sample_exactly(
    df: DataFrame, key: Sequence[str], size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement. If there are fewer, log a warning and return all rows.

    The rows with the lowest random priority are selected, so smaller samples are subsets of larger ones. Only the keys
    are read to find the priority cutoff; the rows are then filtered without a shuffle.
    """
    if size < 0:
        raise ValueError(f"a sample cannot have {size} rows")
    if size == 0:
        return df.limit(0)
    sort_key = [random_bits("sample", seed, key).alias("_priority"), *key]
    cutoff = _find_nth_by_priority(df.select(*sort_key), size)
    if cutoff is None:
        log.warning(
            "The input has fewer than the %d rows asked for; the sample is all of it.",
            size,
        )
        return df
    return df.filter(
        F.struct(*sort_key)
        <= F.struct(*(F.lit(cutoff[name]).alias(name) for name in ("_priority", *key)))
    )


def pool_bucket(key: Sequence[str]) -> Column:
    """Return the hash bucket that ``draw_with_replacement`` uses to index a row."""
    return random_below(POOL_BUCKETS, "pool", 0, key)


def draw_with_replacement(
    pool: DataFrame,
    key: Sequence[str],
    num_draws: int,
    seed: int = DEFAULT_SEED,
    bucket_sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Add ``draws``, the number of times each row is selected in exactly ``num_draws`` independent, uniform draws.

    Rows are indexed by hash bucket and position within the bucket, which avoids a global sort. Each draw is a random
    index, and draws are aggregated before the join to the pool. Pass a precomputed histogram of ``pool_bucket`` as
    ``bucket_sizes`` to save a scan.
    """
    if num_draws == 0:
        return pool.withColumn("draws", F.lit(0).cast("bigint"))
    spark = pool.sparkSession
    bucket = pool_bucket(key)
    sizes = dict(
        sorted(
            (histogram(pool, bucket) if bucket_sizes is None else bucket_sizes).items()
        )
    )
    *starts, pool_size = accumulate(sizes.values(), initial=0)
    if pool_size == 0:
        raise ValueError(f"cannot make {num_draws} draws from no rows")

    # Safe to broadcast: at most POOL_BUCKETS rows.
    offsets = F.broadcast(
        create_small_dataframe(
            spark, zip(sizes, starts, strict=True), "_bucket bigint, _start bigint"
        )
    )
    position = F.row_number().over(Window.partitionBy("_bucket").orderBy(*key)) - 1
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_draws // DRAWS_PER_TASK
    )
    draw_counts = (
        spark.range(num_draws, numPartitions=num_partitions)
        .groupBy(random_below(pool_size, "draw", seed, ["id"]).alias("_number"))
        .agg(F.count("*").alias("draws"))
    )
    return (
        pool.withColumn("_bucket", bucket)
        .join(offsets, "_bucket")
        .withColumn("_number", F.col("_start") + position)
        .join(draw_counts, "_number", "left")
        .fillna({"draws": 0})
        .drop("_bucket", "_start", "_number")
    )
