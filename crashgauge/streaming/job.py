"""A wrapper for starting streaming queries, plus the append and upsert sinks they write to."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from crashgauge.session import settings
from crashgauge.sources.folders import (
    get_or_create_version,
    read_text,
    require_version,
    write_text,
)
from crashgauge.sources.keyed_table import KeyedTable

# RocksDB keeps state on executor disks instead of the heap, changelog checkpointing uploads only each batch's changes,
# and disabling row count tracking avoids a read before every write. Session settings override these defaults.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that checkpoints to ``<folder>/checkpoint``. A job built on the same folder resumes from it."""

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]

    def start(
        self, state_partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query with a trigger, such as ``processingTime='1 minute'``.

        The state partition count defaults to the shuffle partition count and cannot change after the first start.
        """
        conf = {
            name: self.spark.conf.get(name, default)
            for name, default in _STATE_STORE_CONF.items()
        }
        if state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(state_partitions)
        # A query copies the session's settings when it starts.
        with settings(self.spark, conf):
            return (
                self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the current result."""
        self.start(state_partitions, availableNow=True).awaitTermination()
        return self.result()


def append_rows(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append to the Parquet table ``<folder>/table``. The file sink's log makes each batch visible exactly once."""
    spark, path = df.sparkSession, f"{folder}/table"
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return StreamJob(
        spark, writer, folder, lambda: spark.read.schema(df.schema).parquet(path)
    )


def upsert_rows(df: DataFrame, folder: str, key_columns: Sequence[str]) -> StreamJob:
    """Upsert a streaming aggregate into the keyed table ``<folder>/table``. Each batch writes only changed rows."""
    spark = df.sparkSession
    metadata = json.dumps({"schema": df.schema.jsonValue(), "key": key_columns})
    get_or_create_version(
        spark,
        f"{folder}/layout",
        lambda path: write_text(spark, f"{path}/layout.json", metadata),
    )
    table = KeyedTable(spark, f"{folder}/table", df.schema, key_columns)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id + 1)

    return StreamJob(
        spark,
        df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        table.read,
    )


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by ``upsert_rows`` as of its last committed batch. Works from any Spark application."""
    metadata = json.loads(
        read_text(spark, f"{require_version(spark, f'{folder}/layout')}/layout.json")
    )
    return KeyedTable(
        spark,
        f"{folder}/table",
        StructType.fromJson(metadata["schema"]),
        metadata["key"],
    ).read()
