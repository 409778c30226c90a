"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that groups of rows span multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
