"""Feature statistics: distributions by label, correlations, and drift between historical and new reports."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgauge.functions.values import is_finite
from crashgauge.operators.basics import coalesce_input_splits
from crashgauge.operators.ordered import with_running_totals
from crashgauge.schema import MEASURES, NUMERIC_FEATURES
from crashgauge.session import create_small_dataframe

# Bin edges have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000

_SUMMARY_AGGREGATES = {
    "row_count": F.count,
    "mean_value": F.avg,
    "std_value": F.stddev,
    "min_value": F.min,
    "max_value": F.max,
}


def summarize_by_label(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each numeric model feature, per label."""
    features = (
        F.struct(
            F.lit(name), *(agg_fn(name) for agg_fn in _SUMMARY_AGGREGATES.values())
        )
        for name in NUMERIC_FEATURES
    )
    summaries = df.groupBy("label").agg(F.array(*features).alias("features"))
    return summaries.select(
        "label", F.inline("features").alias("feature", *_SUMMARY_AGGREGATES)
    )


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric features and label in one pass; null for constant columns.

    The pairs share simple sums, which keeps the aggregate narrow enough for code generation. Values are shifted by a
    reference row, so that a large mean causes no precision loss and the sums of a constant column are exactly 0.
    """
    variables = (*NUMERIC_FEATURES, "label")
    reference_row = df.first() or dict.fromkeys(variables, 0)
    shifted_df = df.select(
        *((F.col(name) - float(reference_row[name])).alias(name) for name in variables)
    )
    values = {name: F.col(name) for name in variables}
    means = {name: F.avg(name) for name in variables}
    count = F.count("*")

    def covariance(a: str, b: str) -> Column:
        return F.try_divide(F.sum(values[a] * values[b]), count) - means[a] * means[b]

    stddevs = {name: F.sqrt(covariance(name, name)) for name in variables}
    pairs = (
        F.struct(
            F.lit(a), F.lit(b), F.try_divide(covariance(a, b), stddevs[a] * stddevs[b])
        )
        for a, b in combinations(variables, 2)
    )
    correlations = shifted_df.select(F.array(*pairs).alias("pairs"))
    return correlations.select(
        F.inline("pairs").alias("variable_a", "variable_b", "correlation")
    )


def compute_severe_rate_bands(df: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute the severe rate in exact equal-frequency bands of each numeric feature. Equal values share a band."""
    value_counts = (
        df.unpivot("label", NUMERIC_FEATURES, "feature", "value")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("rows"), F.sum("label").alias("severe"))
    )
    preceding_count = F.col("rows_so_far") - F.col("rows")
    return (
        with_running_totals(value_counts, ["feature"], ["value"], ["rows"])
        .groupBy(
            "feature",
            F.floor(num_bands * preceding_count / F.col("rows_total"))
            .cast("int")
            .alias("band_no"),
        )
        .agg(
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
            F.sum("rows").alias("row_count"),
            (F.sum("severe") / F.sum("rows")).alias("severe_rate"),
        )
    )


def estimate_bin_edges(df: DataFrame, num_bins: int) -> DataFrame:
    """Estimate the edges between ``num_bins`` equal-frequency bins of each numeric feature from quantile sketches."""
    edges = F.percentile_approx(
        "value", [i / num_bins for i in range(1, num_bins)], QUANTILE_ACCURACY
    )
    return (
        coalesce_input_splits(df)
        .unpivot([], NUMERIC_FEATURES, "feature", "value")
        .groupBy("feature")
        .agg(F.count("*").alias("row_count"), edges.alias("cuts"))
        .select(
            "feature", "row_count", F.posexplode("cuts").alias("position", "cut_value")
        )
        .select(
            "feature", (F.col("position") + 1).alias("cut_no"), "row_count", "cut_value"
        )
    )


def compute_drift(history: DataFrame, new_reports: DataFrame) -> DataFrame:
    """Compare each measure's finite old and new values by count, mean and exact Kolmogorov-Smirnov distance."""
    sides = ("old", "new")
    old_df = history.select(F.lit("old").alias("side"), *MEASURES)
    new_df = (
        new_reports.select("accident_id", *MEASURES)
        .distinct()
        .select(F.lit("new").alias("side"), *MEASURES)
    )
    value_counts = (
        old_df.union(new_df)
        .unpivot("side", list(MEASURES), "measure", "value")
        .filter(is_finite("value"))
        .groupBy("measure", "value")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
    )
    # Zero-count placeholder rows keep measures with no values in the result.
    placeholders = create_small_dataframe(
        history.sparkSession,
        [(name, 0, 0) for name in MEASURES],
        "measure string, old bigint, new bigint",
    )
    old_cdf, new_cdf = (
        F.try_divide(f"{side}_so_far", f"{side}_total") for side in sides
    )
    return (
        with_running_totals(value_counts, ["measure"], ["value"], sides)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("measure")
        .agg(
            *(F.sum(side).alias(f"{side}_count") for side in sides),
            *(
                F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(
                    f"{side}_mean"
                )
                for side in sides
            ),
            F.max(F.abs(old_cdf - new_cdf)).alias("ks_distance"),
        )
    )
