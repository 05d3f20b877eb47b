"""Detect benchmark contamination in documents using approximate string matching.

By the q-gram lemma, a string of m characters that occurs with at most k edits shares at least
``m + 1 - q * (k + 1)`` q-grams with that occurrence, and they lie on ``k + 1`` adjacent diagonals
(Rasmussen, Stoye and Myers, 2006). Shared q-grams are therefore counted in overlapping diagonal
bands, first per item and then per window, and only bands that meet this threshold are aligned.
The filter has no false negatives.

Documents are never shuffled. The benchmark is indexed and broadcast in blocks of bounded size.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from moodtape.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    runs,
    window_hashes,
)
from moodtape.llm.batches import (
    Columns,
    columns_of,
    map_chunks,
    scan_with_broadcast_blocks,
)
from moodtape.llm.documents import (
    select_id_and_text,
    row_key,
    whole_text,
    exclude_documents,
)

# The index of a block takes about 180 MB in each Python worker.
BLOCK_CHARS = 4_000_000

_CHUNK_BYTES = 2**19
_HITS_IN_MEMORY = 600_000
_MAX_WINDOW_HITS_IN_MEMORY = 2_000_000
_ALIGNMENT_BATCH_SIZE = 20_000
_SPACE = ord(" ")


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds for detecting a leaked benchmark item.

    Texts are lowercased, and each run of characters other than letters, marks and digits is
    collapsed to one space. Items are split into sliding windows of ``window_chars`` characters; a
    shorter item is a single window. An item has leaked if any window, or the full item, occurs with
    at most ``edit_rate`` edits per character and fewer edits than it has non-overlapping q-grams.
    Items shorter than ``min_chars`` are ignored because they would match by chance.
    """

    window_chars: int = 64
    edit_rate: float = 0.08
    q: int = 9
    min_chars: int = 24


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    ``start`` and ``end`` (exclusive) are code point offsets spanning all matching windows.
    ``edits`` is the minimum edit distance of any window, and ``coverage`` is the fraction of the
    item's windows that match. Null and empty texts never match. Null ids are reported like any
    other id. Rows with the same id and text are deduplicated; ``row_key`` distinguishes the rest.

    If only the full item matches, its span and edit distance are reported with ``coverage`` 0.
    """
    items = benchmark.select(col("item_id").cast("long"), whole_text()).distinct()
    n_blocks = (items.agg(F.sum(length("text"))).first()[0] or 0) // block_chars + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    indexes = (
        QgramIndex(items.filter(block_id == i).toArrow(), config)
        for i in range(n_blocks)
    )
    texts = select_id_and_text(docs, row_key())
    schema = "doc_id long, row_key long, item_id long, start long, end long, edits int, share double"

    def scan_documents(broadcast_index: Broadcast) -> DataFrame:
        def search_chunk(chunk: pa.RecordBatch) -> Columns:
            return broadcast_index.value.leaks(chunk)

        return map_chunks(texts, search_chunk, schema, chunk_bytes=_CHUNK_BYTES)

    return (
        scan_with_broadcast_blocks(docs.sparkSession, indexes, scan_documents)
        .groupBy("doc_id", "row_key", "item_id")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("edits").alias("edits"),
            F.max("share").alias("coverage"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item."""
    leaks = find_leaks(docs, benchmark, config).select("doc_id", "row_key")
    return exclude_documents(docs, leaks, row_key())


class QgramIndex:
    """An inverted q-gram index over a block of benchmark items and their sliding windows."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._q = q = config.q
        self._item_ids = items["item_id"].combine_chunks()
        self._codes, _, item_starts, item_sizes = _normalize_texts(
            items["text"].combine_chunks(), 0
        )

        window_sizes = np.minimum(item_sizes, config.window_chars)
        is_long_enough = item_sizes >= max(config.min_chars, q)
        self._item_windows = np.where(is_long_enough, item_sizes - window_sizes + 1, 0)
        # Below this many edits at least one window still matches, so no full-item search is needed.
        min_edits_to_miss = (_budgets(window_sizes, config) + 1) * (
            item_sizes // config.window_chars
        )
        needs_full_match = (item_sizes > window_sizes) & (
            _budgets(item_sizes, config) >= min_edits_to_miss
        )
        self._windows, self._wholes = (
            _Windows(self._codes, item_starts, sizes, counts.astype(int), config)
            for sizes, counts in (
                (window_sizes, self._item_windows),
                (item_sizes, needs_full_match),
            )
        )

        # Hash collisions only add false positives, which the alignment step filters out.
        n_grams = np.where(is_long_enough, item_sizes - q + 1, 0)
        self._bits = min(int(32 * n_grams.sum() + 1).bit_length(), 23)
        item_positions = concat_ranges(item_starts, n_grams).astype(np.int32)
        slots = self._slots(self._codes)[item_positions]
        slot_order = np.argsort(slots)
        self._slot_starts = sizes_to_offsets(
            np.bincount(slots, minlength=2**self._bits)
        ).astype(np.int32)
        self._hit_items = np.repeat(np.arange(len(n_grams), dtype=np.int32), n_grams)[
            slot_order
        ]
        self._hit_places = item_positions[slot_order]

    def leaks(self, chunk: pa.RecordBatch) -> Columns:
        """Return one row per text in the chunk and indexed item found in it."""
        # Padding keeps every band within the array bounds and every alignment within one text.
        padding = max(self._windows.reach, self._wholes.reach)
        codes, source_positions, text_starts, text_sizes = _normalize_texts(
            chunk["text"], padding
        )
        candidates = {
            matcher: [np.empty((2, 0), int)]
            for matcher in (self._windows, self._wholes)
        }
        for hits in self._hits(codes, padding):
            for matcher, bands in candidates.items():
                bands.extend(matcher.bands(*hits))
        window_matches, full_matches = (
            matcher.matches(codes, np.hstack(bands))
            for matcher, bands in candidates.items()
        )
        # Give full-item matches negative indices to exclude them from the window count.
        full_matches[1] = ~full_matches[1]
        items, windows, starts, ends, edits = np.hstack([window_matches, full_matches])

        rows = np.searchsorted(text_starts, (starts + ends) // 2, "right") - 1
        starts = np.maximum(starts, text_starts[rows])
        ends = np.minimum(ends, (text_starts + text_sizes)[rows])
        spans = source_positions[starts], source_positions[ends - 1]
        bands = np.array([rows, items, windows, *spans, edits])
        sort_order = np.lexsort((edits, windows, items, rows))
        rows, items, windows, starts, last_positions, edits = bands[:, sort_order]
        best, _ = runs(rows, windows)
        group_starts, _ = runs(rows[best], items[best])
        n_windows = np.add.reduceat(windows[best] >= 0, group_starts, dtype=int)
        return {
            **columns_of(
                chunk.select(["doc_id", "row_key"]).take(rows[best][group_starts])
            ),
            "item_id": self._item_ids.take(items[best][group_starts]),
            "start": np.minimum.reduceat(starts[best], group_starts),
            "end": np.maximum.reduceat(last_positions[best], group_starts) + 1,
            "edits": np.minimum.reduceat(edits[best], group_starts),
            "share": n_windows / self._item_windows[items[best][group_starts]],
        }

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return (window_hashes(codes, self._q) >> 64 - self._bits).view(np.int64)

    def _hits(
        self, codes: np.ndarray, overlap: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the item, item position and shift of each q-gram hit, in overlapping batches."""
        slots = self._slots(codes)
        hit_starts = self._slot_starts.take(slots)
        n_hits = self._slot_starts.take(slots + 1) - hit_starts
        text_positions = np.flatnonzero(n_hits)
        hit_starts = hit_starts[text_positions]
        n_hits = n_hits[text_positions]
        for start, size in zip(*runs(np.cumsum(n_hits) // _HITS_IN_MEMORY)):
            batch = slice(
                start,
                np.searchsorted(
                    text_positions, text_positions[start + size - 1] + overlap
                ),
            )
            hits = concat_ranges(hit_starts[batch], n_hits[batch])
            item_positions = self._hit_places.take(hits)
            shifts = np.repeat(text_positions[batch], n_hits[batch]) - item_positions
            yield self._hit_items.take(hits), item_positions, shifts


class _Windows:
    """Sliding windows with stride 1: each item has ``counts`` windows of ``sizes`` characters."""

    def __init__(
        self,
        codes: np.ndarray,
        item_starts: np.ndarray,
        sizes: np.ndarray,
        counts: np.ndarray,
        config: MatchConfig,
    ):
        max_edits = _budgets(sizes, config)
        self._codes, self._has_windows = codes, counts > 0
        self._item_bounds = sizes + 1 - config.q * (max_edits + 1)
        self._items, self._sizes, self._budgets, self._window_bounds = (
            np.repeat(values.astype(np.int32), counts)
            for values in (np.arange(len(sizes)), sizes, max_edits, self._item_bounds)
        )
        self._starts = concat_ranges(item_starts, counts).astype(np.int32)
        self._last_grams = self._starts + self._sizes - config.q
        self._half_band = int(self._budgets.max(initial=1))
        self.reach = int(self._sizes.max(initial=0)) + 2 * self._half_band

    def bands(
        self, items: np.ndarray, item_positions: np.ndarray, shifts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the window and first diagonal of each band that meets its hit threshold."""
        hits = np.flatnonzero(self._has_windows[items])
        hits = hits[self._in_full_band(items[hits], shifts[hits])]
        text_positions = item_positions[hits] + shifts[hits]
        step = max(_MAX_WINDOW_HITS_IN_MEMORY // self.reach, 1)
        for start in range(0, len(hits), step):
            end = np.searchsorted(
                text_positions, text_positions[start : start + step][-1] + self.reach
            )
            yield self._window_bands(
                item_positions[hits[start:end]], shifts[hits[start:end]]
            )

    def matches(self, codes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return item, window, start, end and edits for bands that align within the edit budget."""
        bands = bands[:, np.unique(bands[0] << 32 | bands[1], return_index=True)[1]]
        batches = np.array_split(
            bands, bands.shape[1] // _ALIGNMENT_BATCH_SIZE + 1, axis=1
        )
        alignments = np.hstack([self._aligned(codes, *batch) for batch in batches])
        return np.vstack([self._items[alignments[0]], alignments])

    def _in_full_band(self, items: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        """Flag hits in bands that meet the threshold per item. No window can meet it elsewhere."""
        half_bands = (
            items.astype(np.int64) << 32
            | (shifts + len(self._codes)) // self._half_band
        )
        bands = _bands_meeting_threshold(half_bands, self._item_bounds)
        is_in_band = pc.is_in(
            pa.array(half_bands), pa.array(np.append(bands, bands + 1))
        )
        return is_in_band.to_numpy(zero_copy_only=False)

    def _window_bands(
        self, item_positions: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        """Find candidate bands, counting each hit towards every window containing its q-gram."""
        first_windows = np.searchsorted(self._last_grams, item_positions)
        n_windows = (
            np.searchsorted(self._starts, item_positions, "right") - first_windows
        )
        windows = concat_ranges(first_windows, n_windows)
        diagonals = np.repeat(shifts, n_windows) + self._starts[windows]
        bands = _bands_meeting_threshold(
            windows << 32 | diagonals // self._half_band, self._window_bounds
        )
        return np.array([bands >> 32, (bands & 2**32 - 1) * self._half_band])

    def _aligned(
        self, codes: np.ndarray, windows: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return window, start, end and edits of each band's best alignment within the edit budget.

        Computes banded edit distance for all bands at once, one window character at a time. Each
        cell encodes ``edits * width`` plus the offset of the diagonal where its alignment started.
        """
        width = 2 * self._half_band
        offsets = np.arange(width)
        results = [np.empty((4, 0), int)]
        cells = np.tile(offsets, (len(windows), 1))
        position = 0
        while len(windows):
            expected = self._codes[self._starts[windows] + position, None]
            next_cells = cells + width * (
                codes[diagonals[:, None] + offsets + position] != expected
            )
            np.minimum(next_cells[:, :-1], cells[:, 1:] + width, out=next_cells[:, :-1])
            cells = (
                np.minimum.accumulate(next_cells - offsets * width, axis=1)
                + offsets * width
            )
            position += 1
            edits, start_offsets = np.divmod(cells.min(axis=1), width)
            in_budget = edits <= self._budgets[windows]
            is_complete = self._sizes[windows] == position
            if is_complete.any():
                ends = diagonals + cells.argmin(axis=1) + position
                alignments = np.array([windows, diagonals + start_offsets, ends, edits])
                results.append(alignments[:, in_budget & is_complete])
            is_active = in_budget & ~is_complete
            windows = windows[is_active]
            diagonals = diagonals[is_active]
            cells = cells[is_active]
        return np.hstack(results)


def _budgets(sizes: np.ndarray, config: MatchConfig) -> np.ndarray:
    return np.minimum((sizes * config.edit_rate).astype(int), sizes // config.q - 1)


def _bands_meeting_threshold(
    half_bands: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the lower half of each band that meets its threshold, given each hit's half-band.

    The high 32 bits of a half-band key index into ``thresholds``. A band consists of two adjacent
    half-bands, so every half-band belongs to two bands.
    """
    half_bands, counts = np.unique(half_bands, return_counts=True)
    band_counts = counts.copy()
    band_counts[:-1] += counts[1:] * (np.diff(half_bands) == 1)
    min_hits = thresholds[half_bands >> 32]
    return np.concatenate(
        [half_bands[band_counts >= min_hits], half_bands[counts >= min_hits] - 1]
    )


def _normalize_texts(texts: pa.Array, padding: int) -> tuple[np.ndarray, ...]:
    """Return the normalized code points of all texts, with ``padding`` zeros around each text.

    Also returns each code point's position in its original text, and each text's start and size.
    """
    content, _ = flatten_bytes(texts)
    code_points = np.frombuffer(content.tobytes().decode().encode("utf-32-le"), "<u4")
    folded = _case_fold_table(int(code_points.max(initial=0)).bit_length()).take(
        code_points
    )
    offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    follows_word = np.concatenate([[False], folded != _SPACE])
    follows_word[offsets] = False
    retained_indices = np.flatnonzero((folded != _SPACE) | follows_word[:-1])
    bounds = np.searchsorted(retained_indices, offsets)
    sizes = np.diff(bounds)
    sizes[sizes > 0] -= folded[retained_indices[bounds[1:][sizes > 0] - 1]] == _SPACE
    starts = sizes_to_offsets(sizes + padding) + padding
    codes, source_positions = np.zeros((2, starts[-1]), np.uint32)
    for start, size, first, offset in zip(starts, sizes, bounds, offsets):
        indices = retained_indices[first : first + size]
        codes[start : start + size], source_positions[start : start + size] = (
            folded[indices],
            indices - offset,
        )
    return codes, source_positions, starts[:-1], sizes


@cache
def _case_fold_table(bits: int) -> np.ndarray:
    """Map code points below ``2 ** bits`` to lowercase, and non-word characters to a space."""

    def fold_case(character: str) -> int:
        return (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LMN"
            else _SPACE
        )

    return np.fromiter(
        map(fold_case, map(chr, range(min(2**bits, sys.maxunicode + 1)))), np.uint32
    )
