"""Look up which documents contain each hash, at a scale of roughly one hash per word.

Documents are partitioned into blocks, and hashes into the same number of buckets. A block sends
each bucket one row with arrays of its distinct hashes, and receives aggregates for those that occur
in multiple documents. This limits skew: even a hash found in every document reaches its bucket only
once per block. The block count scales with the input, which keeps both blocks and buckets small.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtape.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets, runs
from moodtape.llm.batches import Columns
from moodtape.session import add_package_to_worker_path

HASHES_PER_BLOCK = 500_000

_LEAST = np.iinfo(np.int64).min
_MOST = np.iinfo(np.int64).max


class Postings(NamedTuple):
    """Hashes and their occurrence statistics, stored as parallel arrays."""

    hashes: np.ndarray
    counts: np.ndarray  # number of occurrences
    earliest: np.ndarray  # smallest id of a document containing the hash
    at: np.ndarray  # position of the first occurrence in that document
    last: np.ndarray  # largest id of a document containing the hash

    @classmethod
    def of(
        cls, hashes: np.ndarray, ids: np.ndarray, at: np.ndarray, is_indexed: np.ndarray
    ) -> Postings:
        """Build one entry per occurrence. Entries where ``is_indexed`` is false are lookup-only."""
        min_ids = np.where(is_indexed, ids, _MOST)
        max_ids = np.where(is_indexed, ids, _LEAST)
        return cls(
            hashes.view(np.int64), is_indexed.astype(np.int64), min_ids, at, max_ids
        )

    def merged(self) -> tuple[Postings, np.ndarray]:
        """Aggregate by hash, returning the result and each input entry's index into it."""
        encoded = pa.array(self.hashes).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        group_ids = encoded.indices.to_numpy()

        def aggregate(
            operation: np.ufunc, values: np.ndarray, identity: int
        ) -> np.ndarray:
            result = np.full(len(hashes), identity, np.int64)
            operation.at(result, group_ids, values)
            return result

        min_ids = aggregate(np.minimum, self.earliest, _MOST)
        positions = aggregate(
            np.minimum,
            np.where(self.earliest == min_ids[group_ids], self.at, _MOST),
            _MOST,
        )
        counts = aggregate(np.add, self.counts, 0)
        max_ids = aggregate(np.maximum, self.last, _LEAST)
        return Postings(hashes, counts, min_ids, positions, max_ids), group_ids

    def take(self, indices: np.ndarray) -> Postings:
        """Return the entries at the given indices."""
        return Postings(*(column[indices] for column in self))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` that have an entry, and those entries' indices."""
        indices = (
            pc.index_in(hashes.view(np.int64), pa.array(self.hashes))
            .fill_null(-1)
            .to_numpy()
        )
        return np.flatnonzero(indices >= 0), indices[indices >= 0]


_PACKED_POSTINGS_SCHEMA = "block int, bucket int, " + ", ".join(
    f"`{name}` binary" for name in Postings._fields
)


def map_with_postings(
    docs: DataFrame,
    size: int,
    extract_postings: Callable[[pa.RecordBatch], Postings],
    func: Callable[[pa.RecordBatch, Postings], list[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block of whole documents and the postings of its shared hashes.

    ``extract_postings`` lists the hashes in a block, and ``size`` is their approximate total count
    across all blocks. ``docs`` must have a ``doc_id`` column and is scanned twice.
    """
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    n_blocks = max(spark.sparkContext.defaultParallelism, -(-size // HASHES_PER_BLOCK))
    packed_schema, output_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_PACKED_POSTINGS_SCHEMA, schema)
    )

    def aggregate_block(block: pa.Table) -> pa.Table:
        postings, _ = extract_postings(_to_record_batch(block)).merged()
        bucket_ids, columns = _pack_postings(
            postings, (postings.hashes >> 32) % n_blocks
        )
        block_ids = np.full(len(bucket_ids), block["block"][0].as_py())
        return pa.table(
            {"block": block_ids, "bucket": bucket_ids, **columns}, schema=packed_schema
        )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        postings, sizes = _unpack_postings(bucket)
        totals, group_ids = postings.merged()
        is_shared = (totals.last > totals.earliest)[group_ids]
        block_ids = np.repeat(bucket["block"].to_numpy(), sizes)
        block_ids, columns = _pack_postings(
            totals.take(group_ids[is_shared]), block_ids[is_shared]
        )
        bucket_ids = np.full(len(block_ids), bucket["bucket"][0].as_py())
        return pa.table(
            {"block": block_ids, "bucket": bucket_ids, **columns}, schema=packed_schema
        )

    def process_block(block: pa.Table, shared_postings: pa.Table) -> pa.Table:
        parts = func(_to_record_batch(block), _unpack_postings(shared_postings)[0])
        return pa.concat_tables(
            pa.table(dict(part), schema=output_schema) for part in parts
        )

    def assign_blocks() -> DataFrame:
        return docs.withColumn(
            "block", pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int")
        )

    partial_postings = (
        assign_blocks()
        .groupBy("block")
        .applyInArrow(aggregate_block, _PACKED_POSTINGS_SCHEMA)
    )
    shared_postings = partial_postings.groupBy("bucket").applyInArrow(
        aggregate_bucket, _PACKED_POSTINGS_SCHEMA
    )
    return (
        assign_blocks()
        .groupBy("block")
        .cogroup(shared_postings.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.concat_batches(table.to_batches())


def _pack_postings(postings: Postings, keys: np.ndarray) -> tuple[np.ndarray, Columns]:
    """Group postings by key, returning the distinct keys and one row of packed arrays per key."""
    order = np.argsort(keys, kind="stable")
    starts, sizes = runs(keys[order])
    arrays = (
        to_binary_array(column, sizes_to_offsets(sizes))
        for column in postings.take(order)
    )
    return keys[order[starts]], dict(zip(Postings._fields, arrays))


def _unpack_postings(rows: pa.Table) -> tuple[Postings, np.ndarray]:
    """Return the concatenated postings of all rows and the number of entries per row."""
    arrays = [flatten_bytes(rows[name].combine_chunks()) for name in Postings._fields]
    return (
        Postings(*(content.view(np.int64) for content, _ in arrays)),
        np.diff(arrays[0][1]) // 8,
    )
