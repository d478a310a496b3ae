"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashgauge.plans import (
    cleaning,
    csv_intake,
    evaluation,
    exploration,
    features,
    modelling,
    revisions,
    sampling,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    csv_intake,
    cleaning,
    revisions,
    sampling,
    features,
    modelling,
    evaluation,
    exploration,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
