"""Jobs that calibrate model scores into probabilities that match observed rates.

Training on balanced data inflates probabilities, and raw margins are not probabilities. Isotonic regression handles both.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from crashgauge.functions.severity import binary_label
from crashgauge.functions.values import is_finite
from crashgauge.operators.isotonic import fit_calibrations, with_calibrated_probability
from crashgauge.sources.folders import new_version, require_version
from crashgauge.sources.tables import publish_table, save_table, scratch_table


def _group_by_score(scores: DataFrame) -> GroupedData:
    return scores.filter(is_finite(F.col("score"))).groupBy("run_id", "score")


def recalibrate(score_log: DataFrame, output_dir: str) -> DataFrame:
    """Fit a calibration per run, write the ``calibration`` and ``scores`` tables, and return ``scores``.

    Every distinct finite score is calibrated. Rows with null severity get a probability but are excluded from the fit.
    """
    counts_df = scratch_table(
        _group_by_score(score_log).agg(
            F.count("*").alias("row_count"),
            F.count("severity").alias("judged_count"),
            F.count_if(F.isnotnull("severity") & (binary_label() == 1)).alias(
                "severe_count"
            ),
        )
    )
    with new_version(score_log.sparkSession, output_dir) as version_dir:
        calibration_df = save_table(
            fit_calibrations(counts_df), f"{version_dir}/calibration"
        )
        return save_table(
            with_calibrated_probability(counts_df.drop("severe_count"), calibration_df),
            f"{version_dir}/scores",
        )


def apply_calibration(
    scores: DataFrame, calibration_dir: str, output_dir: str
) -> DataFrame:
    """Calibrate new scores using the latest ``recalibrate`` output, then write and return the ``scores`` table."""
    spark = scores.sparkSession
    calibration_df = spark.read.parquet(
        f"{require_version(spark, calibration_dir)}/calibration"
    )
    return publish_table(
        with_calibrated_probability(
            _group_by_score(scores).agg(F.count("*").alias("row_count")), calibration_df
        ),
        output_dir,
        "scores",
    )
