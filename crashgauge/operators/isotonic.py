"""Exact isotonic calibration: per run, the best-fitting non-decreasing map from score to severe-accident probability.

The fit uses the pool adjacent violators algorithm (PAVA). Pools can be merged in any order, so each range partition of
the sorted scores is pooled independently first. The resulting pools have strictly increasing severe rates, so n rows
yield at most about n^(2/3) of them. Only these pools are shuffled to one task per run for the final merge.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashgauge.operators.basics import broadcast_if_small
from crashgauge.operators.ordered import with_running_totals

_POOL_COLUMNS = ("run_id", "score", "judged_count", "severe_count")


def _pool_adjacent_violators(df: DataFrame) -> DataFrame:
    """Run PAVA within each partition. Each pool is identified by its minimum score."""

    def pool_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools = []
        for batch in batches:
            for run_id, score, total, severe in zip(
                *batch.to_pydict().values(), strict=True
            ):
                while (
                    pools
                    and pools[-1][0] == run_id
                    and pools[-1][3] * total >= severe * pools[-1][2]
                ):
                    _, score, prev_total, prev_severe = pools.pop()
                    total = total + prev_total
                    severe = severe + prev_severe
                pools.append((run_id, score, total, severe))
        if pools:
            yield pa.record_batch(
                list(map(list, zip(*pools, strict=True))), names=_POOL_COLUMNS
            )

    return df.sortWithinPartitions("run_id", "score").mapInArrow(
        pool_partition, df.schema.toNullable()
    )


def fit_calibrations(counts: DataFrame) -> DataFrame:
    """Fit each run's calibration step function from ``judged_count`` and ``severe_count`` per run and distinct score.

    Each step has a 1-based ``step_no``, a lower bound ``from_score`` and a calibrated probability ``chance``.
    """
    local_pools = _pool_adjacent_violators(
        counts.filter("judged_count > 0")
        .select(*_POOL_COLUMNS)
        .repartitionByRange("run_id", "score")
    )
    return _pool_adjacent_violators(local_pools.repartition("run_id")).select(
        "run_id",
        F.row_number()
        .over(Window.partitionBy("run_id").orderBy("score"))
        .cast("bigint")
        .alias("step_no"),
        F.col("score").alias("from_score"),
        (F.col("severe_count") / F.col("judged_count")).alias("chance"),
    )


def with_calibrated_probability(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``chance``, the probability of the last calibration step that starts at or below each score.

    Rows must be unique on ``run_id`` and ``score``. Scores below all steps use the first; runs without steps get null.
    """
    step_starts = steps.select(
        "run_id", F.col("from_score").alias("score"), F.lit(1).alias("opens")
    )
    combined_df = scores.withColumn("opens", F.lit(0)).unionByName(
        step_starts, allowMissingColumns=True
    )
    return (
        with_running_totals(
            combined_df, ["run_id"], ["score", F.desc("opens")], ["opens"]
        )
        .filter("opens = 0")
        .withColumn("step_no", F.greatest("opens_so_far", F.lit(1)))
        .join(broadcast_if_small(steps), ["run_id", "step_no"], "left")
        .select(*scores.columns, "chance")
    )
