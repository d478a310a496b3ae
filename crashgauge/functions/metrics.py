"""Classification metrics, with label 1 (severe) as the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each confusion matrix cell to its (label, prediction) pair.
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

METRICS = ("accuracy", "precision", "recall", "f1")
METRIC_DECIMALS = 4


def confusion_counts() -> list[Column]:
    """Return aggregate expressions for the confusion matrix counts of the ``label`` and ``prediction`` columns."""
    label = F.col("label")
    prediction = F.col("prediction")
    return [
        F.count_if((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in OUTCOMES.items()
    ]


def metric_values() -> dict[str, Column]:
    """Compute the unrounded ``METRICS`` from the tn, fp, fn and tp columns. A zero denominator yields 0."""
    tn, fp, fn, tp = map(F.col, OUTCOMES)
    ratios = {
        "accuracy": (tp + tn, tp + tn + fp + fn),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return {
        name: F.coalesce(F.try_divide(*ratio), F.lit(0.0))
        for name, ratio in ratios.items()
    }


def logistic(margin: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Return the negative log-likelihood of the true label. The result is finite for any finite margin."""
    neg_signed_margin = margin * (1 - 2 * label)
    return F.greatest(neg_signed_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(neg_signed_margin))
    )
