"""Bin packing of document pieces into as few training sequences as possible.

Pieces of equal length are interchangeable, so packing is planned on a histogram of piece lengths,
whose size depends on the sequence capacity rather than the corpus. Gaps are filled exactly where
one, two or three available lengths sum to the gap, and the remaining pieces are placed by best-fit
decreasing. Spark then ranks the pieces within each length and joins them to the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from moodtape.execution import materialize
from moodtape.llm.batches import rows_to_columns
from moodtape.llm.tokens import token_pieces
from moodtape.sizing import broadcast_lookup


class Placement(NamedTuple):
    """A range of sequences, each holding ``per_sequence`` pieces of one length from an offset."""

    length: int
    first_sequence: int
    sequences: int
    first_offset: int
    per_sequence: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_token_id: int = 2
) -> DataFrame:
    """Split documents with ``token_pieces`` and assign each piece a ``sequence_id`` and ``offset``.

    All rows are packed, including those with null or duplicate ids. Null or empty text is one token.
    """
    return pack(token_pieces(docs, tokenizer_path, capacity, eos_token_id), capacity)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    distributed by a hash of their id. Existing ``sequence_id`` and ``offset`` columns are replaced
    and all others are preserved. A length outside 1 to ``capacity`` raises ``ValueError``.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    # Lengths can be heavily skewed, so salt them and rank each bucket in parallel.
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(xxhash64("doc_id", "piece"), lit(n_buckets)).alias("lane")
    bucket_sizes = materialize(pieces.groupBy("length", salt).count())
    if not bucket_sizes.filter(
        ~col("length").between(1, capacity).eqNullSafe(True)
    ).isEmpty():
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    length_counts = dict(bucket_sizes.groupBy("length").sum("count").collect())
    plan = spark.createDataFrame(
        _plan_with_ranks(plan_packing(length_counts, capacity))
    )

    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", xxhash64("row")
    )
    rank = col("rank")
    per_sequence = col("per_sequence")
    relative_rank = rank - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", relative_rank, per_sequence
    )
    return (
        pieces.select(struct("*").alias("row"), "length", salt)
        .withColumn("in_lane", row_number().over(bucket_window) - 1)
        .join(
            bucket_sizes.withColumn("before", cumulative_count - col("count")),
            ["length", "lane"],
        )
        .withColumn("rank", col("before") + col("in_lane"))
        .join(broadcast_lookup(plan), "length")
        .filter(
            (relative_rank >= 0) & (relative_rank < col("sequences") * per_sequence)
        )
        .select(
            "row.*",
            sequence_id.alias("sequence_id"),
            (col("first_offset") + relative_rank % per_sequence * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan placements for a histogram of piece lengths. Runtime doesn't grow with the counts.

    Pieces longer than half the capacity each need their own sequence, so their gaps are filled
    first. Splitting a large gap among short pieces can displace a medium piece that would nearly
    have filled it, so several limits on the gap size to split are tried, and the plan with the
    fewest sequences is returned.
    """

    def build_plan(max_split_gap: int) -> _PackingPlan:
        plan = _PackingPlan(length_counts, capacity)
        min_large_length = capacity // 2 + 1
        plan.fill_exactly(min_large_length, sizes=(1,))
        plan.fill_exactly(max(capacity - max_split_gap, min_large_length), sizes=(2, 3))
        plan.fit_best(min_large_length)
        plan.fill_exactly(1, sizes=(1, 2, 3))
        plan.fit_best(1)
        return plan

    plans = (build_plan(capacity * sixteenths // 16) for sixteenths in range(8, -1, -1))
    return min(plans, key=lambda plan: plan.opened).placements


class _PackingPlan:
    """An incrementally built packing plan. Sequences with the same layout are tracked as a range."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self.opened = 0
        self._stock = _PiecePool(length_counts)
        self._capacity = capacity

    def fill_exactly(self, min_first_length: int, sizes: tuple[int, ...]) -> None:
        """Open a sequence for each piece whose gap n other pieces fill exactly, for n in ``sizes``."""
        for first_length in filter(
            self._stock.left.get, range(self._capacity, min_first_length - 1, -1)
        ):
            for combination in self._stock.fillings(
                self._capacity - first_length, sizes
            ):
                lengths = (first_length, *combination)
                if n_sequences := self._stock.take(lengths):
                    for length, offset in zip(lengths, accumulate(lengths, initial=0)):
                        self.placements.append(
                            Placement(length, self.opened, n_sequences, offset, 1)
                        )
                    self.opened += n_sequences
                if not self._stock.left[first_length]:
                    break

    def fit_best(self, min_first_length: int) -> None:
        """Pack by best-fit decreasing. Only pieces of at least ``min_first_length`` open sequences."""
        remaining = self._stock.left
        gaps: list[tuple[int, int, int]] = []
        for length in sorted(remaining, reverse=True):
            while remaining[length]:
                best_fit_index = bisect_left(gaps, (length,))
                needs_new_sequence = best_fit_index == len(gaps)
                if needs_new_sequence and length < min_first_length:
                    break
                new_range = (self._capacity, self.opened, remaining[length])
                gap, first_sequence, n_available = (
                    new_range if needs_new_sequence else gaps.pop(best_fit_index)
                )
                per_sequence = min(gap // length, remaining[length])
                n_sequences = min(n_available, remaining[length] // per_sequence)
                offset = self._capacity - gap
                self.placements.append(
                    Placement(length, first_sequence, n_sequences, offset, per_sequence)
                )
                remaining[length] -= n_sequences * per_sequence
                insort(gaps, (gap - per_sequence * length, first_sequence, n_sequences))
                if needs_new_sequence:
                    self.opened += n_sequences
                elif n_sequences < n_available:
                    insort(
                        gaps,
                        (gap, first_sequence + n_sequences, n_available - n_sequences),
                    )


class _PiecePool:
    """Counts of unplaced pieces by length, with a cache of length pairs keyed by their sum."""

    def __init__(self, length_counts: Mapping[int, int]):
        self.left = Counter(length_counts)
        self._pairs: dict[int, list[tuple[int, int]]] = {}

    def fillings(self, gap: int, sizes: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        """Yield length combinations that sum to ``gap``, most balanced first to save short pieces."""
        if 1 in sizes and self.left[gap]:
            yield (gap,)
        if 2 in sizes:
            yield from self._pairs_of(gap)
        if 3 in sizes:
            for shortest in filter(self.left.get, range(gap // 3, 0, -1)):
                pairs = self._pairs_of(gap - shortest)
                yield from ((*pair, shortest) for pair in pairs if pair[1] >= shortest)

    def take(self, lengths: tuple[int, ...]) -> int:
        """Remove as many copies of the combination as the pool allows and return their number."""
        n_copies = min(self.left[length] // lengths.count(length) for length in lengths)
        for length in lengths:
            self.left[length] -= n_copies
        return n_copies

    def _pairs_of(self, total: int) -> list[tuple[int, int]]:
        all_pairs = ((total - shorter, shorter) for shorter in range(total // 2, 0, -1))
        candidates = self._pairs.get(total, all_pairs)
        get_remaining = self.left.get
        self._pairs[total] = [
            pair
            for pair in candidates
            if get_remaining(pair[0]) and get_remaining(pair[1])
        ]
        return self._pairs[total]


def _plan_with_ranks(plan: list[Placement]) -> pa.Table:
    """Convert the plan to an Arrow table, adding each placement's starting rank within its length."""
    next_rank, rows = Counter(), []
    for placement in plan:
        rows.append((*placement, next_rank[placement.length]))
        next_rank[placement.length] += placement.sequences * placement.per_sequence
    names = (*Placement._fields, "first_rank")
    return pa.table(
        rows_to_columns(rows, names), pa.schema({name: pa.int64() for name in names})
    )
