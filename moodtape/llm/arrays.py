"""Vectorised helpers for byte buffers, word tokenization, hashing and run-length encoding."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in order, split on ASCII whitespace."""

    vocabulary: pa.Array
    ids: np.ndarray  # vocabulary index of each word
    rows: np.ndarray  # source row index of each word
    counts: np.ndarray  # word count per text

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        rows = pc.list_parent_indices(word_lists).to_numpy()[is_word]
        counts = np.bincount(rows, minlength=len(texts))
        return cls(
            encoded.dictionary, encoded.indices.to_numpy()[is_word], rows, counts
        )

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of words in any n-gram of ``width`` words that repeats within its text."""
        hashes = window_hashes(mix64(self.rows << 32 | self.ids), width)
        starts = np.flatnonzero(self.rows[: len(hashes)] == self.rows[width - 1 :])
        _, inverse, counts = np.unique(
            hashes[starts], return_inverse=True, return_counts=True
        )
        repeated_starts = starts[counts[inverse] > 1]
        mask = np.zeros(len(self.ids), bool)
        for offset in range(width):
            mask[repeated_starts + offset] = True
        return mask


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def string_hashes(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64) + GOLDEN_RATIO_64
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash per sliding window of ``width`` values. High bits are best mixed."""
    hashes = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += values[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))
