"""Severity counts maintained incrementally from a stream of revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgauge.schema import to_ddl
from crashgauge.sources.folders import get_current_version, new_version
from crashgauge.sources.revised_table import RevisedTable
from crashgauge.streaming.job import StreamJob

_GROUP_COLUMNS = {"state_code": "string", "severity": "int"}


def _to_count_deltas(accidents: DataFrame, delta: int) -> DataFrame:
    return accidents.select(*_GROUP_COLUMNS, F.lit(delta).alias("row_count"))


def revised_severity_counts(
    accidents: DataFrame, updates: DataFrame, folder: str
) -> StreamJob:
    """Count accidents per state and severity, starting from ``accidents`` and applying each batch of ``updates``.

    Each batch adds 1 per applied version that is not a withdrawal and subtracts 1 per replaced row, avoiding a full
    recount. Versions and counts are stored by batch number and derived from earlier batches, so replaying a batch
    after a restart is idempotent.
    """
    spark = accidents.sparkSession
    revised_table = RevisedTable(spark, f"{folder}/versions", _GROUP_COLUMNS)
    counts_dir = f"{folder}/counts"

    def read_counts(before: int | None = None) -> DataFrame:
        schema = to_ddl({**_GROUP_COLUMNS, "row_count": "bigint"})
        return spark.read.schema(schema).parquet(
            get_current_version(spark, counts_dir, before)
        )

    def write_counts(partial_counts: DataFrame, batch_number: int) -> None:
        totals_df = partial_counts.groupBy(*_GROUP_COLUMNS).agg(
            F.sum("row_count").alias("row_count")
        )
        with new_version(spark, counts_dir, batch_number) as version_dir:
            totals_df.filter("row_count != 0").write.parquet(version_dir)

    def apply_updates(batch_df: DataFrame, batch_id: int) -> None:
        batch_number = batch_id + 1
        applied_df = revised_table.apply(batch_df, batch_number)
        added_df = _to_count_deltas(applied_df.filter("NOT withdrawn"), 1)
        retracted_df = _to_count_deltas(
            revised_table.replaced_by(applied_df, batch_number), -1
        )
        write_counts(
            read_counts(batch_number).union(added_df).union(retracted_df), batch_number
        )

    revised_table.create(accidents)
    if get_current_version(spark, counts_dir) is None:
        write_counts(_to_count_deltas(revised_table.read(), 1), 0)
    return StreamJob(
        spark, updates.writeStream.foreachBatch(apply_updates), folder, read_counts
    )
