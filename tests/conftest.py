"""Shared Spark session and test data fixtures."""

import logging
import os

import pytest
from pyspark.sql import SparkSession

from crashgauge.operators.model_input import build_model_input
from crashgauge.operators.weather import standard_weather_groups
from crashgauge.plans.inputs import usable_history
from crashgauge.session import checkpoint
from tests.invented import make_dataframe, make_varied_accidents


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01"
        )


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with daylight saving time, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def rule(spark):
    return standard_weather_groups(spark)


@pytest.fixture(scope="session")
def history(spark, medium_dir):
    """Return about 14,000 rows of model input."""
    return checkpoint(usable_history(spark, medium_dir))


@pytest.fixture(scope="session")
def few_rows(spark, rule):
    """Return 400 rows of model input in which distance and snow predict the label."""
    return checkpoint(
        build_model_input(
            make_dataframe(spark, "accidents", make_varied_accidents(400)), rule
        ).coalesce(1)
    )


@pytest.fixture
def job_log(caplog):
    caplog.set_level(logging.INFO, "crashgauge")
    return caplog
