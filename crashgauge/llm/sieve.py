"""Bloom filter prefiltering to avoid shuffling wide rows in joins where few rows match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgauge.llm.columns import unique_column_name
from crashgauge.operators.basics import compute_once
from crashgauge.sources.tables import scratch_table

# The bitmap is broadcast as one row of two longs per 64 bits, so it has at most 2^20 rows regardless of key count.
BLOOM_FILTER_BITS = 2**26


def split_by_bloom_filter(
    df: DataFrame,
    join_key: Column,
    keys_df: DataFrame,
    num_bits: int = BLOOM_FILTER_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against the single column of ``keys_df``.

    Each key in ``keys_df``, including null, is hashed to one bit. The false positive rate is at most the key count
    divided by ``num_bits``. More keys make the filter less selective, but it never produces false negatives.
    """
    position_col, word_index_col, bitmask_col = (
        unique_column_name(df, f"sieve_{name}") for name in ("place", "word", "flags")
    )
    word_index = F.shiftright(position_col, 6)
    bit_offset = (F.col(position_col) % 64).cast("int")

    def hash_to_position(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(num_bits))

    bitmap = scratch_table(
        keys_df.select(hash_to_position(keys_df[0]).alias(position_col))
        .groupBy(word_index.alias(word_index_col))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
            ).alias(bitmask_col)
        )
    )
    hashed_df = compute_once(df, **{position_col: hash_to_position(join_key)})
    joined_df = hashed_df.join(
        F.broadcast(bitmap), word_index == F.col(word_index_col), "left"
    )
    might_match = F.bit_get(bitmask_col, bit_offset).eqNullSafe(1)
    return joined_df.filter(might_match).drop(
        position_col, word_index_col, bitmask_col
    ), joined_df.filter(~might_match).drop(position_col, word_index_col, bitmask_col)
