"""Interpretation of fitted severity models: feature effects, importances, calibration and ablation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgauge.functions.metrics import log_loss
from crashgauge.models.classifiers import Forest, LinearModel
from crashgauge.models.encoding import WEATHER
from crashgauge.models.training import TrainingSet, fit_logistic
from crashgauge.schema import NUMERIC_FEATURES
from crashgauge.session import map_concurrently

_ALL_COLUMNS = frozenset({*NUMERIC_FEATURES, WEATHER})
_ROAD_COLUMNS = frozenset({"distance", "duration_minutes"})

FEATURE_SETS = {
    "none": frozenset(),
    "road": _ROAD_COLUMNS,
    "weather": _ALL_COLUMNS - _ROAD_COLUMNS,
    "all": _ALL_COLUMNS,
}

CONVERGED_ITERATIONS = 1_000
CONVERGED_TOLERANCE = 1e-9


def feature_effects(model: LinearModel) -> dict[str, float]:
    """Return each numeric feature's unscaled weight, and each weather group's margin with numeric features at zero.

    Every row has exactly one weather slot set, so only the sum of the intercept and a slot's weight is identifiable.
    """
    return {
        slot.feature: model.weights[slot.feature]
        + (0.0 if slot.group is None else model.intercept)
        for slot in model.encoding.slots
    }


def feature_importances(forest: Forest) -> dict[str, float]:
    """Return a forest's normalised impurity-based feature importances in descending order."""
    features = [slot.feature for slot in forest.encoding.slots]
    importances = (
        [0.0] * len(features)
        if forest.trees is None
        else forest.trees.featureImportances.toArray().tolist()
    )
    return dict(
        sorted(zip(features, importances, strict=True), key=lambda item: -item[1])
    )


def evaluate_by_weather(model: LinearModel, df: DataFrame) -> DataFrame:
    """Evaluate a logistic model per weather group: observed severe rate, mean predicted probability and log loss."""
    return (
        model.predict(df)
        .groupBy(WEATHER)
        .agg(
            F.count("*").alias("row_count"),
            F.avg("label").alias("severe_rate"),
            F.avg("score").alias("mean_probability"),
            F.avg(log_loss(F.col("margin"), F.col("label"))).alias("log_loss"),
        )
    )


def min_log_loss_by_feature_set(training: TrainingSet) -> dict[str, float]:
    """Return the minimum mean training log loss of logistic regression for each of ``FEATURE_SETS``."""
    if not training.encoding.has_both_labels:
        return dict.fromkeys(FEATURE_SETS, 0.0)

    def fit(columns: frozenset[str]) -> LinearModel:
        return fit_logistic(
            training.only(columns), CONVERGED_ITERATIONS, CONVERGED_TOLERANCE
        )

    models = map_concurrently(training.rows.sparkSession, fit, FEATURE_SETS.values())
    losses_df = training.rows.select(
        *(F.avg(log_loss(model.margin(), F.col("label"))) for model in models.values())
    )
    losses = dict(zip(models, losses_df.first(), strict=True))
    # A feature set can always match the loss of any of its subsets by setting the remaining weights to 0.
    return {
        name: min(losses[subset] for subset in losses if subset <= cols)
        for name, cols in FEATURE_SETS.items()
    }
