"""Class balancing by oversampling: keep all m mild rows and sample m severe rows with replacement."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgauge.functions.chance import DEFAULT_SEED
from crashgauge.functions.severity import (
    binary_label,
    is_valid_severity,
    severity_class,
)
from crashgauge.operators.basics import (
    CONTENT_HASH_COLUMNS,
    repeat_rows,
    with_content_hash,
)
from crashgauge.operators.cleaning import drop_incomplete
from crashgauge.operators.sampling import (
    draw_with_replacement,
    histogram,
    pool_bucket,
    sample_exactly,
)
from crashgauge.operators.splits import ACCIDENT_KEY, CONTENT_KEY, is_train_row
from crashgauge.session import checkpoint
from crashgauge.sources.tables import scratch_table

DEFAULT_SAMPLE_SIZE = 10_000
BROADCAST_LIMIT_ROWS = 250_000


class NoSevereRowsError(ValueError):
    """Raised when the input has mild rows but no severe rows to sample from."""


def label_complete_reports(reports: DataFrame) -> DataFrame:
    """Filter to complete reports with a valid severity and add the binary ``label``."""
    return (
        drop_incomplete(reports)
        .filter(is_valid_severity())
        .withColumn("label", binary_label())
    )


def build_label_table(accidents: DataFrame) -> DataFrame:
    """Materialise the id, severity and label of the accidents returned by ``label_complete_reports``.

    The completeness check reads every column. Later counting and sampling only need to read these three.
    """
    return scratch_table(
        label_complete_reports(accidents).select("accident_id", "severity", "label")
    )


def with_class_sizes(labels_df: DataFrame) -> DataFrame:
    """Add ``severity_class`` and its ``class_size`` to mild and severe rows."""
    classified_df = labels_df.withColumn("severity_class", severity_class())
    class_sizes_df = classified_df.groupBy("severity_class").agg(
        F.count("*").alias("class_size")
    )
    return classified_df.join(F.broadcast(class_sizes_df), "severity_class")


@dataclass(frozen=True)
class Oversampling:
    """A balanced dataset that stores each row once with a ``copies`` count, and is expanded only when needed."""

    mild: DataFrame
    severe: DataFrame
    key: Sequence[str]
    mild_count: int
    severe_count: int

    def counted(self) -> DataFrame:
        """Return each input row once. ``copies`` is 1 for mild rows, and 0 or more for severe rows."""
        return self.mild.unionByName(self.severe)

    def rows(self, labelled_df: DataFrame) -> DataFrame:
        """Return the 2m rows of the balanced dataset. ``copy_no`` numbers the copies of each input row from 1.

        ``labelled_df`` is the original input, with any columns needed in the output. Only its severe rows are shuffled.
        """
        mild_df = labelled_df.filter("label = 0").withColumn("copy_no", F.lit(1))
        copy_counts_df = self.severe.filter("copies > 0").select(*self.key, "copies")
        severe_df = labelled_df.filter("label = 1").join(copy_counts_df, list(self.key))
        return mild_df.unionByName(
            self._repeat(severe_df, F.col("copies")).drop("copies")
        )

    def per_severity(self) -> DataFrame:
        """For each severity level, count the rows before and after balancing, and the rows never sampled."""
        return (
            self.counted()
            .groupBy("severity")
            .agg(
                F.count("*").alias("rows_before"),
                F.sum("copies").alias("rows_after"),
                F.count_if(F.col("copies") == 0).alias("left_out"),
            )
        )

    def split_copies(self, seed: int = DEFAULT_SEED) -> DataFrame:
        """Assign each balanced row to train or test independently, and count each input row's copies per split."""
        copies = F.col("copies")
        is_train = is_train_row([*self.key, "copy_no"], seed)
        split_conditions = {
            "train_copies": (copies > 0) & is_train,
            "test_copies": (copies > 0) & ~is_train,
        }
        mild_df = self.mild.withColumn("copy_no", copies).select(
            *self.key,
            "label",
            *(
                condition.cast("bigint").alias(name)
                for name, condition in split_conditions.items()
            ),
        )
        # A row that was never sampled gets one placeholder copy, which counts towards neither split.
        severe_df = (
            self._repeat(self.severe, F.greatest(copies, F.lit(1)))
            .groupBy(*self.key, "label")
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in split_conditions.items()
                )
            )
        )
        return mild_df.unionByName(severe_df).withColumn(
            "leaked", F.least(*split_conditions) > 0
        )

    def _repeat(self, severe: DataFrame, num_copies: Column) -> DataFrame:
        # Sampling is uniform, so every copy count is close to the mean.
        return repeat_rows(
            severe, self.key, num_copies, self.mild_count // max(self.severe_count, 1)
        )


def oversample(
    labelled_df: DataFrame, key: Sequence[str] = ACCIDENT_KEY, seed: int = DEFAULT_SEED
) -> Oversampling:
    """Oversample severe rows to match the mild row count. Rows must have a unique key and a ``label``.

    A single pass computes both class sizes and the bucket sizes of the sampling pool.
    """
    is_severe = F.col("label") == 1
    bucket_sizes = histogram(labelled_df, F.when(is_severe, pool_bucket(key)))
    mild_count = bucket_sizes.pop(None, 0)
    if mild_count and not bucket_sizes:
        raise NoSevereRowsError(
            f"cannot balance {mild_count} mild accidents: there is no severe one"
        )
    sampled_df = draw_with_replacement(
        labelled_df.filter(is_severe), key, mild_count, seed, bucket_sizes
    )
    return Oversampling(
        mild=labelled_df.filter(~is_severe).withColumn(
            "copies", F.lit(1).cast("bigint")
        ),
        severe=sampled_df.withColumnRenamed("draws", "copies"),
        key=key,
        mild_count=mild_count,
        severe_count=sum(bucket_sizes.values()),
    )


def _sample_record_hashes(hashed_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the content hash of each sampled record, with its number of occurrences in the sample as ``_times``."""
    copies = F.col("count")
    is_severe = F.col("label") == 1
    counts_df = checkpoint(hashed_df.groupBy("label", *CONTENT_HASH_COLUMNS).count())
    totals = counts_df.select(
        F.sum(F.when(~is_severe, copies)), F.count_if(is_severe), F.max(copies)
    ).first()
    mild_count, distinct_severe_count, max_copies = (total or 0 for total in totals)
    if mild_count and not distinct_severe_count:
        raise NoSevereRowsError(
            f"cannot balance {mild_count} mild records: there is no severe one"
        )

    size = min(size, 2 * mild_count)
    severe_size = (
        int(
            np.random.RandomState(seed % 2**32).hypergeometric(
                mild_count, mild_count, size
            )
        )
        if size
        else 0
    )
    expanded_df = repeat_rows(counts_df, CONTENT_HASH_COLUMNS, copies, max_copies)
    mild_df = sample_exactly(
        expanded_df.filter(~is_severe), CONTENT_KEY, size - severe_size, seed
    )
    severe_df = draw_with_replacement(
        expanded_df.filter(is_severe), CONTENT_KEY, severe_size, seed
    ).filter("draws > 0")
    sampled_df = mild_df.withColumn("draws", F.lit(1)).unionByName(severe_df)
    return checkpoint(
        sampled_df.groupBy(*CONTENT_HASH_COLUMNS).agg(F.sum("draws").alias("_times"))
    )


def balanced_sample(
    records: DataFrame, size: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample min(``size``, 2m) rows of the balanced dataset. Records need no key and may be duplicated.

    The balanced dataset is never materialised. The number of severe rows in such a sample is hypergeometric, and those
    rows are independent draws, so only that many are drawn. Records are sampled by content hash, and only the sampled
    ones are shuffled with all their columns. ``records`` is read twice.
    """
    if size < 0:
        raise ValueError(f"a sample cannot have {size} rows")
    hash_cols = list(CONTENT_HASH_COLUMNS)
    hashed_df = with_content_hash(label_complete_reports(records))
    sampled_hashes_df = _sample_record_hashes(hashed_df, size, seed)
    if size <= BROADCAST_LIMIT_ROWS:
        distinct_df = hashed_df.join(
            F.broadcast(sampled_hashes_df), hash_cols
        ).dropDuplicates([*hash_cols, "_times"])
    else:
        distinct_df = hashed_df.dropDuplicates(hash_cols).join(
            sampled_hashes_df, hash_cols
        )
    max_copies = sampled_hashes_df.select(F.max("_times")).first()[0] or 0
    return repeat_rows(distinct_df, hash_cols, F.col("_times"), max_copies).select(
        *records.columns
    )
