"""Jobs that write balanced training data."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgauge.functions.chance import DEFAULT_SEED
from crashgauge.jobs.ingest import store_csv
from crashgauge.operators.balancing import (
    DEFAULT_SAMPLE_SIZE,
    balanced_sample,
    build_label_table,
    label_complete_reports,
    oversample,
)
from crashgauge.operators.cleaning import drop_incomplete
from crashgauge.operators.profiling import PREVIEW_ROWS, count_severities, table_shape
from crashgauge.operators.splits import split_train_test, with_split
from crashgauge.reporting import report
from crashgauge.session import run_concurrently
from crashgauge.sources.csv_files import STANDARD_LAYOUT, Layout, read_csv, write_csv
from crashgauge.sources.folders import new_version, create_scratch_folder
from crashgauge.sources.tables import save_table, save_tables


class Sample(NamedTuple):
    """The path of a saved CSV sample and a DataFrame that reads from it."""

    path: str
    rows: DataFrame


def write_sample(
    spark: SparkSession,
    csv_path: str,
    version_dir: str,
    size: int,
    seed: int,
    layout: Layout,
) -> None:
    """Write ``sample`` (CSV) and ``rejected_lines`` to a new folder, reporting class counts before and after balancing."""
    # Stage the records as Parquet: sampling scans them several times, and reparsing CSV is more expensive.
    records_df, rejected_df, _ = store_csv(
        spark, csv_path, f"{create_scratch_folder(spark, 'sample')}/records", layout
    )
    run_concurrently(
        spark,
        lambda: report(
            "Severity counts before balancing",
            count_severities(drop_incomplete(records_df)),
            version_dir,
        ),
        lambda: write_csv(
            balanced_sample(records_df, size, seed), f"{version_dir}/sample", layout
        ),
        lambda: save_table(rejected_df, f"{version_dir}/rejected_lines"),
    )

    sample_df = open_sample(spark, version_dir, layout).rows
    run_concurrently(
        spark,
        lambda: report(
            "Severity counts in the sample", count_severities(sample_df), version_dir
        ),
        lambda: report("Shape of the sample", table_shape(sample_df), version_dir),
        lambda: report("Rows of the sample", sample_df, version_dir, PREVIEW_ROWS),
    )


def open_sample(spark: SparkSession, version_dir: str, layout: Layout) -> Sample:
    """Read the sample that ``write_sample`` wrote to ``version_dir``."""
    return Sample(
        f"{version_dir}/sample", read_csv(spark, f"{version_dir}/sample", layout)
    )


def prepare_sample(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    layout: Layout = STANDARD_LAYOUT,
) -> Sample:
    """Drop incomplete records from raw CSV, balance the classes, and write ``size`` rows as CSV."""
    with new_version(spark, output_dir) as version_dir:
        write_sample(spark, csv_path, version_dir, size, seed, layout)
    return open_sample(spark, version_dir, layout)


def balance_history(
    accidents: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance the full accident history by oversampling, then write and return the ``balanced`` table."""
    labels_df = build_label_table(accidents)
    oversampled_df = (
        oversample(labels_df, seed=seed)
        .rows(label_complete_reports(accidents))
        .drop("label")
    )
    with new_version(accidents.sparkSession, output_dir) as version_dir:
        report(
            "Severity counts before balancing", count_severities(labels_df), version_dir
        )
        balanced_df = save_table(oversampled_df, f"{version_dir}/balanced")
        report(
            "Severity counts after balancing",
            count_severities(balanced_df),
            version_dir,
        )
    return balanced_df


def split_and_balance(
    accidents: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write disjoint ``train`` and ``test`` tables, balancing only the training set.

    Returns the ID of each mild or severe accident with its ``label``, split (``side``) and number of ``copies``.
    """
    train_labels_df, test_labels_df = split_train_test(
        with_split(build_label_table(accidents), seed=seed)
    )
    oversampling_plan = oversample(train_labels_df, seed=seed)
    train_df, test_df = split_train_test(
        with_split(label_complete_reports(accidents), seed=seed)
    )
    with new_version(accidents.sparkSession, output_dir) as version_dir:
        save_tables(
            version_dir, {"train": oversampling_plan.rows(train_df), "test": test_df}
        )
    return oversampling_plan.counted().unionByName(
        test_labels_df.withColumn("copies", F.lit(1))
    )
