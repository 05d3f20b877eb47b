from __future__ import annotations

import pytest

from tests.scale import settings


@pytest.fixture
def scattered(spark):
    """Spread rows over small Arrow batches and partitions, and disable automatic broadcast joins."""
    overrides = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
    }
    with settings(spark, overrides):
        yield
