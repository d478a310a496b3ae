"""Evaluate predictions with confusion matrix counts and the metrics derived from them.

The operators take rows with a binary (0/1) ``label`` and ``prediction``, grouped by any columns.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgauge.functions.chance import DEFAULT_SEED, random_bits
from crashgauge.functions.metrics import (
    METRIC_DECIMALS,
    OUTCOMES,
    metric_values,
    confusion_counts,
)

BOOTSTRAP_RESAMPLES = 4_000
INTERVAL_QUANTILES = {"low_value": 0.025, "high_value": 0.975}


def count_outcomes(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion counts (tn, fp, fn, tp) per group."""
    return predictions.groupBy(*group_cols).agg(*confusion_counts())


def sum_outcomes(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up confusion counts into coarser groups."""
    return outcomes.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in OUTCOMES)
    )


def with_metrics(outcomes: DataFrame, swapped: bool = False) -> DataFrame:
    """Add accuracy, precision, recall and F1, rounded half up, to confusion counts.

    ``swapped`` transposes the confusion matrix, which exchanges fp with fn and precision with recall. This reproduces
    the results of tools that were passed labels and predictions in the wrong order.
    """
    if swapped:
        outcomes = outcomes.withColumns({"fp": F.col("fn"), "fn": F.col("fp")})
    return outcomes.withColumns(
        {
            name: F.round(value, METRIC_DECIMALS)
            for name, value in metric_values().items()
        }
    )


def unpivot_outcomes(outcomes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows per group, with ``label``, ``prediction`` and ``row_count``."""
    cells = [
        arg for name, cell in OUTCOMES.items() for arg in (*map(F.lit, cell), name)
    ]
    return outcomes.select(
        *group_cols,
        F.stack(F.lit(len(OUTCOMES)), *cells).alias("label", "prediction", "row_count"),
    )


def bootstrap_intervals(
    outcomes: DataFrame, group_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute each metric and its 95% bootstrap confidence interval per group. Groups must be non-empty.

    The metrics depend only on a resample's four confusion counts, which are multinomial. Sampling the counts directly
    is equivalent to resampling the rows, at a cost independent of the row count.
    """

    @F.pandas_udf("array<array<bigint>>")
    def resample(seeds: pd.Series, observed: pd.Series) -> pd.Series:
        return pd.Series(
            np.random.default_rng(group_seed)
            .multinomial(counts.sum(), counts / counts.sum(), BOOTSTRAP_RESAMPLES)
            .tolist()
            for group_seed, counts in zip(seeds, observed, strict=True)
        )

    metrics = F.create_map(
        *(
            arg
            for name, value in metric_values().items()
            for arg in (F.lit(name), value)
        )
    )
    resampled_counts = resample(
        random_bits("bootstrap", seed, group_cols), F.array(*OUTCOMES)
    )
    return (
        outcomes.select(
            *group_cols,
            metrics.alias("estimates"),
            F.explode(resampled_counts).alias("drawn"),
        )
        .withColumns(
            {name: F.get("drawn", position) for position, name in enumerate(OUTCOMES)}
        )
        .select(*group_cols, "estimates", F.explode(metrics).alias("metric", "value"))
        .groupBy(
            *group_cols,
            "metric",
            F.element_at("estimates", F.col("metric")).alias("estimate"),
        )
        .agg(
            *(
                F.percentile("value", quantile).alias(name)
                for name, quantile in INTERVAL_QUANTILES.items()
            )
        )
    )
