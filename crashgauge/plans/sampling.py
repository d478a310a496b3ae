"""Query plans for class balancing, sampling and splitting. Results are deterministic regardless of partitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgauge.functions.chance import DEFAULT_SEED
from crashgauge.functions.severity import binary_label
from crashgauge.jobs.preparation import (
    balance_history,
    prepare_sample,
    split_and_balance,
)
from crashgauge.operators.balancing import (
    DEFAULT_SAMPLE_SIZE,
    build_label_table,
    oversample,
    with_class_sizes,
)
from crashgauge.operators.basics import null_unless, row_count_column
from crashgauge.operators.sampling import sample_exactly
from crashgauge.operators.splits import ACCIDENT_KEY, with_fold, with_split
from crashgauge.plans.inputs import restore_archived_csv
from crashgauge.plans.shared_sql import IS_COMPLETE_SQL
from crashgauge.schema import REPORT_COLUMNS
from crashgauge.sources.folders import create_scratch_folder
from crashgauge.sources.tables import load_table


def _load_class_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_label_table(load_table(spark, data_dir, "accidents"))


def prepare_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a class-balanced sample of 10,000 complete records from the raw CSV and read it back."""
    work_dir = create_scratch_folder(spark, "prepare")
    return prepare_sample(
        spark, restore_archived_csv(spark, data_dir, work_dir), f"{work_dir}/output"
    ).rows


def severity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label complete accident records as mild (majority) or severe (minority) and add the size of each class."""
    labelled_df = with_class_sizes(_load_class_register(spark, data_dir))
    return labelled_df.select("accident_id", "severity", "severity_class", "class_size")


SEVERITY_CLASSES_SQL = f"""
SELECT accident_id, severity, if(severity <= 2, 'mild', 'severe') AS severity_class,
       count(*) OVER (PARTITION BY severity <= 2) AS class_size
FROM accidents WHERE {IS_COMPLETE_SQL} AND severity BETWEEN 1 AND 4
"""


def oversample_severe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample severe accidents to the size of the mild class and return how often each was drawn."""
    balanced = oversample(_load_class_register(spark, data_dir))
    total_draws = row_count_column("total_draws", balanced.mild_count)
    return balanced.severe.select(
        "accident_id", "severity", total_draws, F.col("copies").alias("draws")
    )


def balanced_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full balanced training set: all mild accidents and an equal number of oversampled severe ones."""
    balanced_df = balance_history(
        load_table(spark, data_dir, "accidents"),
        create_scratch_folder(spark, "balanced"),
    )
    return balanced_df.select("accident_id", "copy_no", *REPORT_COLUMNS)


def balance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows before and after balancing, and accidents that were never sampled, for each severity level."""
    return oversample(_load_class_register(spark, data_dir)).per_severity()


def sample_fixed_size(
    spark: SparkSession,
    data_dir: str,
    size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly from the history, without replacement."""
    return sample_exactly(
        load_table(spark, data_dir, "accidents"), ACCIDENT_KEY, size, seed
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each accident to the training or test set using an 80/20 split."""
    return with_split(
        load_table(spark, data_dir, "accidents").select(
            "accident_id", binary_label().alias("label")
        )
    )


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each accident to a split, and each training accident to one of three cross-validation folds."""
    return null_unless(
        with_fold(train_test_split(spark, data_dir)),
        F.col("side") == "train",
        ["fold_no"],
    )


def balance_then_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which accidents leak into both the training and test sets when classes are balanced before splitting."""
    return oversample(_load_class_register(spark, data_dir)).split_copies()


def split_then_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident's split and copy count, balancing only the training set to avoid data leakage."""
    copy_counts_df = split_and_balance(
        load_table(spark, data_dir, "accidents"), create_scratch_folder(spark, "split")
    )
    return copy_counts_df.select("accident_id", "label", "side", "copies")
