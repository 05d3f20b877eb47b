"""Helpers for running NumPy code over a partition's Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtape.execution import materialize
from moodtape.session import add_package_to_worker_path

CHUNK_BYTES = 2**20

Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields named columns, keeping those in ``schema``."""
    add_package_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)
        # Workers are reused, and the next task may need this memory for NumPy rather than Arrow.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    payload_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a function to chunks of rows. Columns that it doesn't return are passed through."""

    def process_chunks(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, payload_col, chunk_bytes):
            yield {**columns_of(chunk), **func(chunk)}

    return map_partitions(df, process_chunks, schema)


def iter_chunks(
    batches: Batches, payload_col: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``chunk_bytes`` in ``payload_col``, plus one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[payload_col])
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
        )
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_key_start)])
            pending = []
        pending.append(batch.slice(last_key_start))
    if pending:
        yield pa.concat_batches(pending)


def columns_of(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return the batch's columns keyed by name."""
    return dict(zip(batch.schema.names, batch.columns))


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def rows_to_columns(records: Iterable[tuple], names: Iterable[str]) -> Columns:
    """Transpose rows into named columns. Empty input produces empty columns."""
    records = list(records)
    return {
        name: [record[index] for record in records] for index, name in enumerate(names)
    }


def scan_with_broadcast_blocks(
    spark: SparkSession,
    blocks: Iterable[object],
    scan: Callable[[Broadcast], DataFrame],
) -> DataFrame:
    """Broadcast each block of a lookup, run ``scan`` with it and union the results.

    This supports lookups too large for a single broadcast. Each result is materialized before the
    next block is loaded, so only one block is in memory at a time.
    """
    results = []
    for block in blocks:
        broadcast_block = spark.sparkContext.broadcast(block)
        results.append(materialize(scan(broadcast_block)))
        broadcast_block.destroy()
    return reduce(DataFrame.union, results)
