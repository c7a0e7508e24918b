"""Fixtures that force small inputs through the code paths meant for large ones."""

import pytest

from fairsketch.llm import line_dedup, tables
from fairsketch.plans import joins


@pytest.fixture
def tiny_batches(spark):
    """Use very small Arrow batches so that every group spans batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def many_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins, and salt any key with more than a few rows as a hot key."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
