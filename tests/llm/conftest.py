"""Fixtures for the corpus operators."""

import pytest

from kithgraph.llm import frames


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the code path for large lookup tables."""
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
