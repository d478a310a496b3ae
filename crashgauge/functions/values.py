"""Predicates for missing and finite values."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_present(value: Column | str, dtype: str) -> Column:
    """Check that a value of Spark type ``dtype`` is not null or NaN. Empty strings and infinities count as present."""
    if dtype in ("double", "float"):
        return F.isnotnull(value) & ~F.isnan(value)
    return F.isnotnull(value)


def is_finite(number: Column | str) -> Column:
    """Check that a number is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return F.isnotnull(number) & (F.abs(number) < math.inf)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical AND."""
    return reduce(operator.and_, conditions)
