"""A versioned accident table that supports updates, inserts and soft deletes (withdrawals)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashgauge.schema import VERSION_COLUMNS, to_ddl
from crashgauge.sources.keyed_table import KeyedTable


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each accident by ``revised_at``, breaking ties by the highest ``update_id``.

    Spark also applies the one-row limit before the shuffle, so accidents with many versions do not cause skew.
    """
    latest_first_window = Window.partitionBy("accident_id").orderBy(
        F.desc("revised_at"), F.desc("update_id")
    )
    return (
        versions.withColumn("_age", F.row_number().over(latest_first_window))
        .filter("_age = 1")
        .drop("_age")
    )


class RevisedTable:
    """Stores the latest version of each accident, with the given ``columns``.

    Withdrawals are kept as tombstones, so an older version that arrives after one is recognised as stale. The table's
    contents are therefore independent of arrival order and batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, folder: str, columns: Mapping[str, str]
    ) -> None:
        schema = StructType.fromDDL(to_ddl({**VERSION_COLUMNS, **columns}))
        self._table = KeyedTable(spark, folder, schema, ["accident_id"])

    def create(self, accidents: DataFrame) -> None:
        """Initialise the table with the unrevised accidents, unless it already exists."""
        null_version_columns = {
            name: F.lit(None).cast(VERSION_COLUMNS[name])
            for name in ("update_id", "revised_at")
        }
        self._table.create(
            accidents.withColumns({**null_version_columns, "withdrawn": F.lit(False)})
        )

    def next_batch(self) -> int:
        """Return the next batch number."""
        return self._table.next_batch()

    def read(
        self, before: int | None = None, ids: DataFrame | None = None
    ) -> DataFrame:
        """Read non-withdrawn accidents, optionally filtered to ``ids``. ``update_id`` is null if never revised."""
        return (
            self._table.read(before, ids)
            .filter("NOT withdrawn")
            .drop("revised_at", "withdrawn")
        )

    def newer_versions(self, versions: DataFrame, batch_number: int) -> DataFrame:
        """Return the versions that supersede those stored before ``batch_number``, at most one per accident.

        Any version supersedes an unrevised accident, so the scan can skip unrevised rows using Parquet statistics.
        """
        version_key = F.struct("revised_at", "update_id")
        revised_df = self._table.read(
            batch_number, versions.select("accident_id").distinct()
        ).filter("update_id IS NOT NULL")
        stored_df = revised_df.select(
            F.col("accident_id").alias("_stored_id"), version_key.alias("_stored_rank")
        )
        is_stale = (F.col("_stored_id") == F.col("accident_id")) & (
            F.col("_stored_rank") >= version_key
        )
        return get_latest_versions(versions).join(stored_df, is_stale, "left_anti")

    def replaced_by(self, new_versions: DataFrame, batch_number: int) -> DataFrame:
        """Return the rows of ``read(batch_number)`` that the given versions replace."""
        return self.read(batch_number, new_versions.select("accident_id"))

    def store(self, new_versions: DataFrame, batch_number: int) -> DataFrame:
        """Upsert the result of ``newer_versions`` and return the written rows."""
        return self._table.upsert(new_versions, batch_number)

    def apply(self, versions: DataFrame, batch_number: int) -> DataFrame:
        """Upsert and return the versions that change the table."""
        return self.store(self.newer_versions(versions, batch_number), batch_number)
