"""SimHash near-duplicate detection using a grid join on per-segment bit counts.

A fingerprint is split into 32 two-bit segments, and each segment's popcount is one coordinate of a
point. Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is
a lower bound on the Hamming distance between their fingerprints. Each point is replicated to the
grid cells within half the maximum distance, so nearby points share a cell, where their fingerprints
are compared. Two unrelated fingerprints collide with a probability of about 2 ** -35. Cells dense
with near duplicates are subdivided before any comparisons are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from moodtape.execution import materialize, working_tables
from moodtape.llm.arrays import runs
from moodtape.llm.batches import (
    Batches,
    Columns,
    map_chunks,
    map_partitions,
    columns_to_numpy,
    rebatch_by_key,
)
from moodtape.llm.components import (
    MAX_EDGES_IN_MEMORY,
    contract_edges,
    connected_components,
)
from moodtape.llm.documents import select_id_and_text
from moodtape.operators.skew import join_lookup

SEED = 42
DENSE_CELL_THRESHOLD = 128

_BITS = 1 << np.arange(64)
_LOW_BITS = 0x5555555555555555


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit ``fingerprint`` for each row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    the XXH64 hash of more than half of the shingles, including duplicates. Text shorter than a
    shingle counts as one shingle, and text with no words has a fingerprint of zero.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        return {"fingerprint": [_fingerprint(text, shingle_words) for text in texts]}

    return map_chunks(
        select_id_and_text(docs), fingerprint_chunk, "doc_id long, fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. Texts with no words are matched like any
    others. Rows that share an id are treated as one document with multiple fingerprints. A row with
    a null id has no edges and a null component.

    Fingerprints are deduplicated first, so exact duplicates add no cost to the join. Each point is
    replicated to about 50 cells for a distance of 1 or 2, and about 1,200 for 3 or 4.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    with working_tables(docs.sparkSession) as persist:
        with_id = fingerprints.filter(col("doc_id").isNotNull())
        points = persist(
            with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        duplicates = join_lookup(with_id, points, ["fingerprint"]).filter(
            col("doc_id") != col("node")
        )
        edges = _link_close_points(points, max_distance).union(
            duplicates.select("doc_id", "node")
        )
        roots = materialize(connected_components(edges, persist).toDF("doc_id", "root"))
    return fingerprints.join(roots, "doc_id", "left").select(
        "doc_id", "fingerprint", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group.

    Ties on id are broken by the smallest text. Rows with a null id are only deduplicated by exact
    text.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    dedup_key = coalesce("doc_id", xxhash64("text")).alias("identity")
    keyed_docs = docs.select(struct("*").alias("document"), dedup_key)
    is_duplicate = (col("identity") == col("doc_id")) & col(
        "document.doc_id"
    ).isNotNull()
    window = Window.partitionBy("identity").orderBy(
        col("document.text").asc_nulls_last()
    )
    return (
        keyed_docs.join(duplicate_ids, is_duplicate, "anti")
        .withColumn("repeat", row_number().over(window))
        .filter(col("repeat") == 1)
        .select("document.*")
    )


def segment_counts(fingerprint: Column) -> Column:
    """Map a fingerprint to its grid point, encoding each segment's popcount as 00, 01 or 11.

    In this encoding, moving to an adjacent cell flips one bit, and the Manhattan distance between
    two points equals their Hamming distance.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def find_close_pairs(
    cells: np.ndarray, members: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield node pairs in the same cell and within ``max_distance`` bits, possibly with duplicates.

    ``members`` has three rows (points, fingerprints, nodes) aligned with the sorted ``cells``, and
    fingerprints must be unique within a cell. In a dense cell, the varying bits are split into
    ``max_distance + 1`` bands. Close fingerprints must match on at least one whole band, so the
    cell is recursively subdivided by each band.
    """

    def is_close(bits: np.ndarray, indices: np.ndarray, offset: int) -> np.ndarray:
        return (
            np.bitwise_count((bits[indices] ^ bits[indices + offset]).view(np.uint64))
            <= max_distance
        )

    points, fingerprints, nodes = members
    starts, sizes = runs(cells)
    is_dense = sizes > max(DENSE_CELL_THRESHOLD, 2**max_distance)
    cell_ends = np.repeat(starts + sizes, sizes)
    indices = np.flatnonzero(np.repeat(~is_dense, sizes))
    for offset in range(1, sizes[~is_dense].max(initial=0)):
        indices = indices[indices + offset < cell_ends[indices]]
        candidates = indices[is_close(points, indices, offset)]
        matches = candidates[is_close(fingerprints, candidates, offset)]
        yield np.array([nodes[matches], nodes[matches + offset]])
    for start, size in zip(starts[is_dense], sizes[is_dense]):
        cell_hashes = fingerprints[start : start + size]
        varying_bits = _BITS[
            _BITS & np.bitwise_or.reduce(cell_hashes ^ cell_hashes[0]) != 0
        ]
        for band in np.array_split(varying_bits, max_distance + 1):
            subcells = cell_hashes & np.bitwise_or.reduce(band)
            order = np.argsort(subcells)
            yield from find_close_pairs(
                subcells[order], members[:, start + order], max_distance
            )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def _link_close_points(points: DataFrame, max_distance: int) -> DataFrame:
    """Connect exactly the points within ``max_distance`` bits, without emitting every pair."""
    cell = col("cell")
    flip_masks = array(
        lit(0), *(shiftleft(lit(1).cast("long"), bit) for bit in range(64))
    )
    invalid_high_bits = shiftrightunsigned(cell, 1).bitwiseAND(bitwise_not(cell))
    entries = points.withColumn("cell", segment_counts(col("fingerprint")))
    for hop in range((max_distance + 1) // 2):
        entries = (
            entries.withColumn("step", explode(flip_masks))
            .select("fingerprint", "node", cell.bitwiseXOR(col("step")).alias("cell"))
            .filter(invalid_high_bits.bitwiseAND(_LOW_BITS) == 0)
        )
        entries = entries.distinct() if hop else entries
    by_cell = (
        entries.repartition("cell")
        .sortWithinPartitions("cell")
        .withColumn("point", segment_counts(col("fingerprint")))
    )
    verify = partial(_verify_edges, max_distance=max_distance)
    return map_partitions(by_cell, verify, "node long, parent long")


def _verify_edges(batches: Batches, max_distance: int) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "cell"):
        cells, *members = columns_to_numpy(
            batch, "cell", "point", "fingerprint", "node"
        )
        edges, n_added = [np.empty((2, 0), np.int64)], 0
        for pairs in find_close_pairs(cells, np.array(members), max_distance):
            edges.append(pairs)
            if (n_added := n_added + pairs.shape[1]) > MAX_EDGES_IN_MEMORY:
                edges = [np.array(contract_edges(*np.hstack(edges)))]
                n_added = 0
        yield dict(zip(("node", "parent"), contract_edges(*np.hstack(edges))))
