"""Shared Spark configuration fixtures for the corpus tests."""

import pytest

from crashgauge.operators import basics
from crashgauge.session import settings
from tests.llm.corpus import LARGE_DATA_CONF


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large tables by disabling broadcast joins and lowering the skew join thresholds."""
    monkeypatch.setattr(basics, "BROADCAST_LIMIT_BYTES", -1)
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to seven rows so that groups span batch boundaries."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
