"""Streaming deduplication of redelivered reports."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``accident_id``. Duplicates can arrive at any time, so every id stays in state.

    Streaming ``dropDuplicates`` has no map-side step, so all duplicates of a report would be shuffled to one task.
    To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["accident_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return reports.mapInArrow(
        deduplicate_batches, reports.schema.toNullable()
    ).dropDuplicates(["accident_id"])
