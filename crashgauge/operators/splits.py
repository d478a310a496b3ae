"""Train/test splits and cross-validation folds, assigned deterministically by row key without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgauge.functions.chance import DEFAULT_SEED, random_below, random_bernoulli
from crashgauge.operators.basics import (
    CONTENT_HASH_COLUMNS,
    repeat_rows,
    with_content_hash,
)
from crashgauge.session import checkpoint

ACCIDENT_KEY = ("accident_id",)
CONTENT_KEY = (*CONTENT_HASH_COLUMNS, "copy_no")
TRAIN_FRACTION = 0.8
NUM_FOLDS = 3


def is_train_row(
    key: Sequence[str], seed: int = DEFAULT_SEED, train_fraction: float = TRAIN_FRACTION
) -> Column:
    """Return a predicate for rows assigned to the training set."""
    return random_bernoulli(train_fraction, "side", seed, key)


def with_split(
    df: DataFrame,
    key: Sequence[str] = ACCIDENT_KEY,
    seed: int = DEFAULT_SEED,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Add ``side``: 'train' with probability ``train_fraction``, otherwise 'test'."""
    return df.withColumn(
        "side",
        F.when(is_train_row(key, seed, train_fraction), "train").otherwise("test"),
    )


def with_fold(
    df: DataFrame,
    key: Sequence[str] = ACCIDENT_KEY,
    seed: int = DEFAULT_SEED,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add ``fold_no``, uniform over 0 to ``num_folds`` - 1 and independent of the train/test split."""
    return df.withColumn(
        "fold_no", random_below(num_folds, "fold", seed, key).cast("int")
    )


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into train and test sets by its ``side`` column."""
    return df.filter("side = 'train'"), df.filter("side = 'test'")


def with_content_key(df: DataFrame) -> DataFrame:
    """Add the surrogate ``CONTENT_KEY`` to rows without an ID: a content hash plus a number to distinguish duplicates.

    Duplicates are counted and regenerated rather than numbered in a window, which a heavily duplicated row would skew.
    """
    counts = checkpoint(
        with_content_hash(df).groupBy(*CONTENT_HASH_COLUMNS, *df.columns).count()
    )
    max_count = counts.select(F.max("count")).first()[0] or 0
    return repeat_rows(counts, CONTENT_HASH_COLUMNS, F.col("count"), max_count).drop(
        "count"
    )
