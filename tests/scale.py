"""Helpers for exercising large-data and job-failure code paths with small test inputs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from moodtape import sizing
from moodtape.operators import skew
from moodtape.sinks.commits import CommitLog


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast joins and small-table repartitioning, and lower skew thresholds."""
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.multiple(skew, SUBSCRIBERS_PER_SHARD=2, ROWS_PER_SHARD=50),
        patch.object(sizing, "SPREAD_BYTES_PER_CORE", 0),
    ):
        yield


class JobStopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_before_commit(dataset: str, number: int) -> Iterator[None]:
    """Fail a job after it writes the files for a dataset's commit, but before it publishes it."""
    publish = CommitLog.publish

    def publish_or_stop(log, base, *args):
        if log.path.endswith(dataset) and base.number + 1 == number:
            raise JobStopped(f"stopped on purpose in {dataset}")
        return publish(log, base, *args)

    with patch.object(CommitLog, "publish", publish_or_stop):
        yield


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield counts of the rows ``read`` and ``written`` by the block's tasks, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = {"read": 0, "written": 0}

    def get_next_stage_id() -> int:
        return context.dagScheduler().nextStageId()

    start_id = get_next_stage_id()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    for stage_id in filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_id, get_next_stage_id()),
    ):
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics["read"] += stage.inputRecords()
        metrics["written"] += stage.outputRecords()
