"""Cross-document line deduplication: keep each shared line only in the first document that has it.

Only hashes are shuffled. They are range-partitioned and sorted by document and position, so a
single streaming pass sees each line's first document before any others. The result is a compressed
bitmap per document, which can be stored and applied to the texts later.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set
from xxhash import xxh3_128_digest

from moodtape.execution import materialize, working_tables
from moodtape.llm.arrays import concat_ranges, runs
from moodtape.llm.batches import (
    Batches,
    Columns,
    columns_of,
    map_chunks,
    map_partitions,
    columns_to_numpy,
)
from moodtape.llm.documents import select_id_and_text, row_key, with_edited_text
from moodtape.session import add_package_to_worker_path

_CHUNK_BYTES = 8 * 2**20
_DOCUMENT_SCHEMA = "doc_id long, row_key long, n_lines long"


def build_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``n_lines``, ``n_dropped`` and ``keep_bitmap`` per document.

    Texts are split on LF; a null or empty text counts as one empty line. A line's deduplication key
    is the line with ASCII whitespace trimmed and ASCII letters lowercased. Lines whose key has at
    least ``min_chars`` code points are kept only in the smallest ``doc_id`` containing that key,
    including any repeats within that document. Keys are compared by a 128-bit hash.

    The bitmap is a Zstandard frame with one bit per line, most significant bit first, set if the
    line is kept. Rows that share an id count as one document and get one bitmap per distinct text.
    Rows with a null id are excluded from deduplication and keep all their lines.
    """
    with working_tables(docs.sparkSession) as persist:
        line_hashes = persist(
            map_chunks(
                select_id_and_text(docs, row_key()),
                partial(_hash_lines, min_chars=min_chars),
                f"{_DOCUMENT_SCHEMA}, position int, high long, low long",
                chunk_bytes=_CHUNK_BYTES,
            )
        )
        sorted_hashes = (
            line_hashes.filter(col("high").isNotNull())
            .repartitionByRange("high")
            .sortWithinPartitions("high", "low", "doc_id", "position")
        )
        dropped_positions = (
            map_partitions(
                sorted_hashes,
                _find_duplicate_lines,
                f"{_DOCUMENT_SCHEMA}, position int",
            )
            .unionByName(line_hashes.filter(col("high").isNull()).drop("high", "low"))
            .groupBy("doc_id", "row_key", "n_lines")
            .agg(collect_set("position").alias("dropped"))
        )
        schema = f"{_DOCUMENT_SCHEMA}, n_dropped long, keep_bitmap binary"
        return materialize(
            map_partitions(dropped_positions, partial(map, _encode_bitmaps), schema)
        )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines by its bitmap. Rows are kept even if no text remains."""
    add_package_to_worker_path(docs.sparkSession)
    edits = bitmaps.filter(col("n_dropped") > 0).select(
        "doc_id", "row_key", col("keep_bitmap").alias("edit")
    )
    return with_edited_text(docs, edits, kept_text)


def drop_duplicate_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove lines that appear in an earlier document, preserving every row of ``docs``."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars))


def kept_text(text: Column, keep_bitmap: Column) -> Column:
    """Return the lines selected by ``keep_bitmap``, joined by LF, or null if ``text`` is null."""

    def filter_batch(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress

        def filter_lines(doc_text: str, bitmap: bytes) -> str:
            keep_mask = np.unpackbits(np.frombuffer(decompress(bitmap), np.uint8))
            return "\n".join(compress(doc_text.split("\n"), keep_mask))

        pairs = (
            (doc_text.as_py(), bitmap.as_py())
            for doc_text, bitmap in zip(texts, bitmaps)
        )
        return pa.array(
            [doc_text and filter_lines(doc_text, bitmap) for doc_text, bitmap in pairs],
            pa.string(),
        )

    return arrow_udf(filter_batch, "string")(text, keep_bitmap)


def _hash_lines(chunk: pa.RecordBatch, min_chars: int) -> Columns:
    """Emit one row per eligible line, plus one row with a null position per document.

    A line that also appears under a smaller id in the same chunk is a known duplicate. It gets a
    null hash and skips the sort. This limits skew: even a line found in every document reaches its
    range partition from only one document per chunk.
    """
    lines = pc.split_pattern(chunk["text"], "\n")
    n_lines = pc.list_value_length(lines).to_numpy()
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    row_indices = np.repeat(np.arange(chunk.num_rows), n_lines)
    has_id = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    is_eligible = (pc.utf8_length(keys).to_numpy() >= min_chars) & has_id[row_indices]
    row_indices = row_indices[is_eligible]
    positions = concat_ranges(0, n_lines)[is_eligible]

    encoded = keys.filter(is_eligible).cast(pa.large_binary()).dictionary_encode()
    key_indices = encoded.indices.to_numpy()
    doc_ids = chunk["doc_id"].fill_null(0).to_numpy()[row_indices]
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, key_indices, doc_ids)
    is_duplicate = doc_ids != min_doc_ids[key_indices]
    digests = b"".join(map(xxh3_128_digest, encoded.dictionary.to_pylist()))
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2)[key_indices].T

    def pad_with_nulls(values: np.ndarray, mask: np.ndarray | None = None) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(values, mask=mask), pa.nulls(chunk.num_rows, pa.int64())]
        )

    row_indices = np.concatenate([row_indices, np.arange(chunk.num_rows)])
    return {
        **columns_of(chunk.select(["doc_id", "row_key"]).take(row_indices)),
        "n_lines": n_lines[row_indices],
        "position": pad_with_nulls(positions),
        "high": pad_with_nulls(high, is_duplicate),
        "low": pad_with_nulls(low, is_duplicate),
    }


def _find_duplicate_lines(batches: Batches) -> Iterator[Columns]:
    """Yield lines outside their hash's first document, tracking only the last hash across batches."""
    prev_hash, prev_first_doc_id = None, None
    for batch in batches:
        high, low, doc_ids = columns_to_numpy(batch, "high", "low", "doc_id")
        run_starts, run_lengths = runs(high, low)
        first_doc_ids = doc_ids[run_starts]
        if (high[0], low[0]) == prev_hash:
            first_doc_ids[0] = prev_first_doc_id
        prev_hash = (high[-1], low[-1])
        prev_first_doc_id = first_doc_ids[-1]
        yield columns_of(batch.filter(doc_ids != np.repeat(first_doc_ids, run_lengths)))


def _encode_bitmaps(batch: pa.RecordBatch) -> Columns:
    zstd_compress = zstandard.ZstdCompressor().compress

    def encode_bitmap(n_lines: int, dropped_positions: np.ndarray) -> bytes:
        keep_mask = np.ones(n_lines, bool)
        keep_mask[dropped_positions] = False
        return zstd_compress(np.packbits(keep_mask).tobytes())

    return {
        **columns_of(batch),
        "n_dropped": pc.list_value_length(batch["dropped"]),
        "keep_bitmap": list(
            map(encode_bitmap, *columns_to_numpy(batch, "n_lines", "dropped"))
        ),
    }
