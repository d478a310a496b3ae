"""Merge-on-read upserts for plain Parquet that write only each batch's changes instead of the whole table."""

import json
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashgauge.session import get_shuffle_partitions, create_small_dataframe
from crashgauge.sources.buckets import MAX_BUCKETS, BucketSpec
from crashgauge.sources.folders import (
    list_finished_versions,
    get_folder_size_bytes,
    new_version,
    read_text,
    write_text,
)
from crashgauge.sources.tables import save_table

# Rewrite the snapshot only when the changes exceed this fraction of its size.
REWRITE_SHARE = 0.125


class _TableState(NamedTuple):
    """The last compacted batch ID, snapshot path, bucket spec and change folders keyed by batch ID."""

    compacted: int
    snapshot: str | None
    buckets: BucketSpec
    changes: dict[int, str]


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as a snapshot bucketed by key, plus numbered batches of upserts.

    Once written, the snapshot is never shuffled: changes and lookup keys are repartitioned to match its buckets.
    Every ``compact_after`` batches, the changes are compacted into one batch, or into the snapshot if they are large.
    Keys must be non-null, and only one writer is supported at a time. The bucket count is the number of shuffle
    partitions in the session that creates the table.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]
    compact_after: int = 24

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot unless one already exists."""
        state = self._parts()
        if state.snapshot is None:
            self._write_snapshot(state.buckets.align(rows), state.buckets, 0)

    def next_batch(self) -> int:
        """Return the ID following that of the last stored batch. Batch IDs start at 1."""
        state = self._parts()
        return max(state.changes, default=state.compacted) + 1

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows``, which must be unique by key, as batch ``batch_id`` and return the stored rows."""
        last_compacted = self._parts(batch_id).compacted
        with new_version(
            self.spark, f"{self.folder}/batches-after-{last_compacted}", batch_id
        ) as folder:
            stored_df = save_table(rows.select(*self.schema.names), folder)
        if batch_id - last_compacted >= self.compact_after:
            self._compact(batch_id)
        return stored_df

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        If ``keys`` is given, it must be deduplicated, and only matching rows are returned. The snapshot scan is then
        pruned to the buckets and key range that those keys cover.
        """
        key_columns, (_, snapshot_path, buckets, change_folders) = list(
            self.key
        ), self._parts(before)

        def filter_by_keys(
            rows: DataFrame, keys_df: DataFrame | None, how: str
        ) -> DataFrame:
            # A shuffle hash join on each bucket's small key set avoids sorting its many wide rows.
            return (
                rows
                if keys_df is None
                else rows.join(
                    buckets.align(keys_df.select(*key_columns)).hint("shuffle_hash"),
                    key_columns,
                    how,
                )
            )

        def read_snapshot() -> DataFrame:
            if snapshot_path is None:
                return create_small_dataframe(self.spark, [], self.schema)
            if keys is None:
                return buckets.read(self.spark, snapshot_path, self.schema)
            bucket_ids, min_key, max_key = keys.agg(
                F.collect_set(buckets.number()),
                F.min(key_columns[0]),
                F.max(key_columns[0]),
            ).first()
            pruned_df = buckets.read(self.spark, snapshot_path, self.schema, bucket_ids)
            return filter_by_keys(
                pruned_df.filter(F.col(key_columns[0]).between(min_key, max_key)),
                keys,
                "left_semi",
            )

        if not change_folders:
            return read_snapshot()
        changes_df = filter_by_keys(self._changes(change_folders), keys, "left_semi")
        return self._newest(changes_df, buckets).unionByName(
            filter_by_keys(read_snapshot(), changes_df, "left_anti")
        )

    def _changes(self, folders: dict[int, str]) -> DataFrame:
        read_parquet = self.spark.read.schema(self.schema).parquet
        return reduce(
            DataFrame.union,
            (
                read_parquet(path).withColumn("_batch", F.lit(batch_id))
                for batch_id, path in folders.items()
            ),
        )

    def _newest(self, changes_df: DataFrame, buckets: BucketSpec) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_batch"))
        )
        return (
            buckets.align(changes_df)
            .withColumn("_age", recency_rank)
            .filter("_age = 1")
            .select(*self.schema.names)
        )

    def _parts(self, before: int | None = None) -> _TableState:
        compactions = list_finished_versions(
            self.spark, f"{self.folder}/snapshots", before
        )
        last_compacted = max(compactions, default=0)
        batches = list_finished_versions(
            self.spark, f"{self.folder}/batches-after-{last_compacted}", before
        )
        if not compactions:
            return _TableState(
                last_compacted,
                None,
                BucketSpec(
                    self.key, min(get_shuffle_partitions(self.spark), MAX_BUCKETS)
                ),
                batches,
            )
        layout = json.loads(
            read_text(self.spark, f"{compactions[last_compacted]}/layout.json")
        )
        compacted_changes = (
            {last_compacted: f"{compactions[last_compacted]}/changes"}
            if layout["has_changes"]
            else {}
        )
        snapshot_path = f"{self.folder}/snapshots/{layout['snapshot']}/rows"
        return _TableState(
            last_compacted,
            snapshot_path,
            BucketSpec(self.key, layout["buckets"]),
            compacted_changes | batches,
        )

    def _compact(self, batch_id: int) -> None:
        _, snapshot_path, buckets, change_folders = self._parts(batch_id + 1)
        changed_bytes = sum(
            get_folder_size_bytes(self.spark, path) for path in change_folders.values()
        )
        if (
            snapshot_path is None
            or changed_bytes
            > REWRITE_SHARE * get_folder_size_bytes(self.spark, snapshot_path)
        ):
            self._write_snapshot(self.read(batch_id + 1), buckets, batch_id)
        elif change_folders:
            with new_version(
                self.spark, f"{self.folder}/snapshots", batch_id
            ) as folder:
                save_table(
                    self._newest(self._changes(change_folders), buckets),
                    f"{folder}/changes",
                )
                self._describe(folder, posixpath.dirname(snapshot_path), buckets)

    def _write_snapshot(
        self, rows: DataFrame, buckets: BucketSpec, batch_id: int
    ) -> None:
        with new_version(self.spark, f"{self.folder}/snapshots", batch_id) as folder:
            buckets.write(rows.select(*self.schema.names), f"{folder}/rows")
            self._describe(folder, folder, buckets)

    def _describe(self, folder: str, snapshot_folder: str, buckets: BucketSpec) -> None:
        layout = {
            "snapshot": posixpath.basename(snapshot_folder),
            "buckets": buckets.size,
            "has_changes": folder != snapshot_folder,
        }
        write_text(self.spark, f"{folder}/layout.json", json.dumps(layout))
