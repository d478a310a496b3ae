"""Deterministic pseudorandom values derived from a row's key.

``rand()`` and ``randomSplit`` depend on partitioning and row order. A hash of the seed and key is stable across
repartitioning, task retries, and inserts or deletes of other rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 599
RANDOM_BITS = 63


def random_bits(salt: str, seed: int, key_cols: Sequence[str]) -> Column:
    """Return a pseudorandom integer in [0, 2^63). Different salts or seeds give independent values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed:d}"), *key_cols), 1)


def random_below(bound: int, salt: str, seed: int, key_cols: Sequence[str]) -> Column:
    """Return a uniformly distributed integer in [0, ``bound``)."""
    return random_bits(salt, seed, key_cols) % bound


def random_bernoulli(
    probability: float, salt: str, seed: int, key_cols: Sequence[str]
) -> Column:
    """Return a boolean column that is true with the given probability."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a chance must lie from 0 to 1, not {probability}")
    return random_bits(salt, seed, key_cols) <= int(probability * 2**RANDOM_BITS) - 1
