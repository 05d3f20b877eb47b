"""Helpers for jobs that run more than one Spark action."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from moodtape.session import resolve_hadoop_path, resolve_store_dir

log = logging.getLogger(__name__)

Materializer = Callable[[DataFrame], DataFrame]

_active_materializer: ContextVar[Materializer | None] = ContextVar(
    "keep_copy", default=None
)


class StepsFailedError(RuntimeError):
    """One or more independent steps of a job failed. All other steps ran to completion."""

    def __init__(self, errors: Mapping[str, BaseException]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)


class SharedTables:
    """Temporary tables shared by concurrent steps. Each is materialized on first access."""

    def __init__(self, folder: str):
        self._folder = folder
        self._tables: dict[Hashable, DataFrame] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    def get(self, key: Hashable, rows: DataFrame, *partition_cols: str) -> DataFrame:
        """Return the table for ``key``, materializing ``rows`` if it doesn't exist yet.

        Filters on ``partition_cols`` benefit from partition pruning.
        """
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._tables:
                folder = f"{self._folder}/{uuid.uuid4().hex}"
                rows.write.partitionBy(*partition_cols).parquet(folder)
                self._tables[key] = rows.sparkSession.read.schema(rows.schema).parquet(
                    folder
                )
        return self._tables[key]


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], object]]
) -> None:
    """Run steps concurrently on the cluster. A failing step does not cancel the others."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    errors = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    for name, error in errors.items():
        log.error("step %s failed: %s", name, error)
    if errors:
        raise StepsFailedError(errors) from next(iter(errors.values()))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back to avoid recomputation.

    Lazy results may depend on the files, so they are only deleted when the enclosing
    ``releasing_copies`` block, if any, exits.
    """
    materializer = _active_materializer.get()
    return (
        materializer(rows)
        if materializer
        else _write_and_reload(rows, resolve_store_dir(rows.sparkSession, None))
    )


@contextmanager
def releasing_copies(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit. Write any results before then."""
    with working_tables(spark) as materializer:
        token = _active_materializer.set(materializer)
        try:
            yield
        finally:
            _active_materializer.reset(token)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted on exit.

    The tables are written to a dedicated temporary directory, and only that directory is deleted.
    """
    folder = resolve_store_dir(spark, None)
    table_ids = count()
    try:
        yield lambda rows: _write_and_reload(rows, f"{folder}/{next(table_ids)}")
    finally:
        path, fs = resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


@contextmanager
def shared_tables(spark: SparkSession) -> Iterator[SharedTables]:
    """Yield ``SharedTables`` backed by a temporary directory that is deleted on exit."""
    folder = resolve_store_dir(spark, None)
    try:
        yield SharedTables(folder)
    finally:
        path, fs = resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block. Lineage is kept, so executor loss is recoverable."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
