"""Hilbert-clustered sharding for file pruning on multiple columns.

Rows are sorted by the Hilbert index of their quantised metadata, then by id. They are range-partitioned into shards
of equal row count, and each shard into sorted runs of roughly equal weight. Each run is one file and covers a small
bounding box of metadata values.

Partition boundaries are computed from the metadata alone. Full rows are then shuffled once, directly to their run's
partition. Uses only DataFrame functions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashgauge.llm.columns import lookup_range, unique_column_name
from crashgauge.llm.hilbert import cell_of, hilbert_index, quantile_cells
from crashgauge.operators.basics import compute_once
from crashgauge.operators.ordered import with_running_totals
from crashgauge.session import get_shuffle_partitions
from crashgauge.sources.folders import new_version, require_version
from crashgauge.sources.tables import save_table, scratch_table

BITS = 8
# Run boundaries are embedded in the query plan as a constant, at about 60 bytes each.
MAX_RUNS = 500_000


def _run_starts(keys: DataFrame, num_shards: int, runs: int) -> DataFrame:
    """Return each ``run``'s first ``curve`` index and ``id``, its ``shard``, and its ``first_slot`` in that shard."""
    key_totals = scratch_table(
        keys.groupBy("curve", "id").agg(
            F.count("*").alias("rows"), F.sum("load").alias("load")
        )
    )
    run_starts = (
        with_running_totals(key_totals, [], ["curve", "id"], ["rows", "load"])
        .withColumn("place", F.expr("rows_so_far - rows"))
        .withColumn(
            "shard", F.expr(f"CAST(place * {num_shards} DIV rows_total AS INT)")
        )
        .withColumn(
            "run",
            F.expr(f"shard + CAST((load_so_far - load) / load_total * {runs} AS INT)"),
        )
        .groupBy("shard", "run")
        .agg(
            F.min_by("curve", "place").alias("curve"),
            F.min_by("id", "place").alias("id"),
            F.min("place").alias("at"),
        )
    )
    first_slot = F.col("at") - F.min("at").over(Window.partitionBy("shard"))
    return run_starts.select(
        "curve", "id", "shard", "run", first_slot.alias("first_slot")
    )


def with_shards(
    df: DataFrame,
    cluster_cols: Sequence[str],
    num_shards: int,
    key_col: str = "doc_id",
    weight: Column | None = None,
    runs: int | None = None,
    bits: int = BITS,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous 0-based index within its shard.

    Each output partition is one run, sorted by slot. Shard row counts differ by at most one. Rows with equal metadata
    can be split by ``key_col``; only rows that also share a key always stay together. Nulls sort first. The total
    ``weight`` is balanced across about ``runs`` runs (by default one per shuffle partition), which does not affect
    shard or slot assignment.
    """
    runs = runs or get_shuffle_partitions(df.sparkSession)
    if num_shards < 1 or num_shards + runs > MAX_RUNS:
        raise ValueError(
            f"there must be at least one shard, and at most {MAX_RUNS} shards and runs together"
        )
    values = list(map(F.col, cluster_cols))
    cells = F.array(*map(cell_of, quantile_cells(df, values, bits), values))
    hilbert_col = unique_column_name(df, "curve")
    run_col = unique_column_name(df, "run")
    indexed_df = compute_once(
        df, **{hilbert_col: hilbert_index(cells, len(cluster_cols), bits)}
    )

    row_weight = (
        F.lit(1) if weight is None else F.greatest(weight.cast("bigint"), F.lit(1))
    )
    run_starts = _run_starts(
        indexed_df.select(hilbert_col, key_col, row_weight).toDF("curve", "id", "load"),
        num_shards,
        runs,
    )
    run_start = F.col(run_col)
    run_id_col = unique_column_name(df, "run_no")
    slot = (
        run_start["first_slot"]
        + F.row_number().over(
            Window.partitionBy(run_id_col).orderBy(hilbert_col, key_col)
        )
        - 1
    )
    return (
        compute_once(
            indexed_df,
            **{
                run_col: lookup_range(
                    run_starts, curve=F.col(hilbert_col), id=F.col(key_col)
                )
            },
        )
        .withColumn(run_id_col, run_start["run"])
        .repartitionById(num_shards + runs, run_id_col)
        .withColumns({"shard": run_start["shard"], "slot": slot})
        .drop(hilbert_col, run_col, run_id_col)
    )


def write_shards(
    sharded_df: DataFrame, cluster_cols: Sequence[str], output_dir: str
) -> DataFrame:
    """Write the result of ``with_shards`` as the ``rows`` table and return the saved table.

    Also write a ``files`` manifest with each ``file``'s ``shard``, row count, and min/max statistics (``least`` and
    ``greatest``) for the clustering columns.
    """
    with new_version(sharded_df.sparkSession, output_dir) as version_dir:
        saved_df = save_table(sharded_df, f"{version_dir}/rows")
        file_stats = saved_df.groupBy(
            saved_df.metadataColumn("_metadata")["file_name"].alias("file"), "shard"
        ).agg(
            F.count("*").alias("rows"),
            F.struct(
                *(F.min(col_name).alias(col_name) for col_name in cluster_cols)
            ).alias("least"),
            F.struct(
                *(F.max(col_name).alias(col_name) for col_name in cluster_cols)
            ).alias("greatest"),
        )
        save_table(file_stats, f"{version_dir}/files")
    return saved_df


def read_box(
    spark: SparkSession, output_dir: str, column_ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within the inclusive ``column_ranges``, pruning files by their min/max statistics."""
    version_dir = require_version(spark, output_dir)
    file_stats, in_range = spark.read.parquet(f"{version_dir}/files"), F.lit(True)
    for col_name, (low, high) in column_ranges.items():
        file_stats = file_stats.filter(
            (F.col("least")[col_name] <= high) & (F.col("greatest")[col_name] >= low)
        )
        in_range &= F.col(col_name).between(low, high)
    paths = [
        f"{version_dir}/rows/{file_name}"
        for (file_name,) in file_stats.select("file").collect()
    ]
    return (
        spark.read.parquet(*paths).filter(in_range)
        if paths
        else spark.read.parquet(f"{version_dir}/rows").limit(0)
    )
