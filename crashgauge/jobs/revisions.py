"""Jobs that merge report inserts, updates and deletes (withdrawals) into stored tables.

These jobs are idempotent: reapplying a stored version is a no-op, so they can safely be rerun after a failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgauge.operators.basics import null_unless
from crashgauge.operators.model_input import (
    is_usable,
    build_model_input,
    with_model_columns,
)
from crashgauge.schema import MODEL_COLUMNS, REPORT_COLUMNS, VERSION_COLUMNS
from crashgauge.sources.deliveries import NUM_DELIVERIES, split_by_arrival
from crashgauge.sources.revised_table import RevisedTable
from crashgauge.sources.tables import publish_table, scratch_table


def merge_updates(
    accidents: DataFrame,
    updates: DataFrame,
    history_dir: str,
    num_batches: int = NUM_DELIVERIES,
) -> DataFrame:
    """Merge updates, batched by arrival time, into the history table in ``history_dir`` and return the result.

    ``accidents`` is read only on the first run, to initialize the table.
    """
    history = RevisedTable(accidents.sparkSession, history_dir, REPORT_COLUMNS)
    history.create(accidents)
    for batch_df in split_by_arrival(updates, "received_at", num_batches):
        history.apply(batch_df, history.next_batch())
    return history.read()


def read_merged_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """Read the history written by ``merge_updates``, for use by the balancing, training and export jobs."""
    return RevisedTable(spark, history_dir, REPORT_COLUMNS).read().drop("update_id")


def read_refreshed_model_input(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the model input that ``update_model_input`` wrote to ``output_dir``."""
    return (
        RevisedTable(spark, f"{output_dir}/model_input", MODEL_COLUMNS)
        .read()
        .drop("update_id")
    )


def _to_model_input_versions(
    updates: DataFrame, weather_groups: DataFrame
) -> DataFrame:
    """Convert updates to versioned model input rows, marking reports that are unusable for training as withdrawn."""
    versions_df = with_model_columns(updates, weather_groups).withColumn(
        "withdrawn", F.col("withdrawn") | ~is_usable()
    )
    return null_unless(versions_df, ~F.col("withdrawn"), MODEL_COLUMNS).select(
        *VERSION_COLUMNS, *MODEL_COLUMNS
    )


def _classify_changes(
    new_versions_df: DataFrame, old_versions_df: DataFrame
) -> DataFrame:
    values = F.struct(*MODEL_COLUMNS)
    old_values = F.col("before")
    is_withdrawn = F.col("withdrawn")
    change_kind = (
        F.when(old_values.isNull() & ~is_withdrawn, "added")
        .when(old_values.isNotNull() & is_withdrawn, "removed")
        .when(old_values != values, "changed")
    )
    return (
        new_versions_df.join(
            old_versions_df.select("accident_id", values.alias("before")),
            "accident_id",
            "left",
        )
        .select("accident_id", change_kind.alias("change_kind"), *MODEL_COLUMNS)
        .filter("change_kind IS NOT NULL")
    )


def update_model_input(
    accidents: DataFrame, updates: DataFrame, weather_groups: DataFrame, output_dir: str
) -> DataFrame:
    """Merge updates into ``<output_dir>/model_input`` and return the rows added, changed or removed by this run.

    Only updated accidents are recomputed; ``accidents`` is read only on the first run. The ``changes`` table is
    published to ``output_dir`` before the model input is committed, so a failure cannot lose the change log.
    """
    table = RevisedTable(
        accidents.sparkSession, f"{output_dir}/model_input", MODEL_COLUMNS
    )
    table.create(build_model_input(accidents, weather_groups))

    batch_id = table.next_batch()
    new_versions_df = scratch_table(
        table.newer_versions(
            _to_model_input_versions(updates, weather_groups), batch_id
        )
    )
    changes_df = publish_table(
        _classify_changes(
            new_versions_df, table.replaced_by(new_versions_df, batch_id)
        ),
        output_dir,
        "changes",
    )
    table.store(new_versions_df, batch_id)
    return changes_df
