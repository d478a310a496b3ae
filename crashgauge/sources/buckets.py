"""Parquet folders bucketed by key, so that joins on the key do not shuffle the stored rows.

Spark only reads bucketing metadata from its catalog, so each folder is temporarily registered as an external table.
Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashgauge.sources.folders import qualify_path

# Spark's default for spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"crashgauge_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketSpec(NamedTuple):
    """The key columns and number of hash buckets of a bucketed table."""

    key: Sequence[str]
    size: int

    def number(self) -> Column:
        """Return a column expression for each row's bucket ID."""
        return F.pmod(F.hash(*self.key), F.lit(self.size))

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket, so that only this side of a join is shuffled."""
        return df.repartition(self.size, *self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder, bucketed and sorted by key. Each task writes one file per non-empty bucket."""
        with _temporary_catalog_table(df.sparkSession) as table_name:
            writer = df.write.bucketBy(self.size, *self.key).sortBy(*self.key)
            writer.saveAsTable(
                table_name, "parquet", path=qualify_path(df.sparkSession, path)
            )

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket_ids: list[int] | None = None,
    ) -> DataFrame:
        """Read a bucketed folder. If ``bucket_ids`` is given, only the files of those buckets are opened."""
        with _temporary_catalog_table(spark) as table_name:
            storage_clause = f"USING parquet CLUSTERED BY ({', '.join(self.key)}) INTO {self.size} BUCKETS LOCATION :path"
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) {storage_clause}",
                {"path": qualify_path(spark, path)},
            )
            df = spark.table(table_name)
        if bucket_ids is None:
            return df
        file_bucket_id = F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast(
            "int"
        )
        return df.filter(file_bucket_id.isin(bucket_ids))
