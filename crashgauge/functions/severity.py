"""Validation and class labels for the ``severity`` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILD_LEVELS = (1, 2)
SEVERE_LEVELS = (3, 4)


def is_valid_severity() -> Column:
    """Return true for a mild or severe level, false for any other level, and null if severity is null."""
    return F.col("severity").isin(*MILD_LEVELS, *SEVERE_LEVELS)


def binary_label() -> Column:
    """Return 0 for mild levels and 1 for anything else, including null. Training jobs drop null severities first."""
    return F.when(F.col("severity").isin(*MILD_LEVELS), 0).otherwise(1)


def severity_class() -> Column:
    """Map severity to 'mild' or 'severe', or to 'other' for null and invalid levels."""
    level = F.col("severity")
    return (
        F.when(level.isin(*MILD_LEVELS), "mild")
        .when(level.isin(*SEVERE_LEVELS), "severe")
        .otherwise("other")
    )
