"""Compact windows: the passages of a text, grouped by their min-hash (Peng, Wang and Deng, 2023).

In the Cartesian tree over a text's token hashes, each node holds the minimum hash in its subtree's
range. That hash is therefore the min-hash of every passage in the range that covers the node's
position (the pivot). A text of n tokens has only about ``2 * n / (span + 1)`` nodes whose range
fits a passage of ``span`` tokens, and these nodes represent all of its passages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from moodtape.llm.arrays import concat_ranges

_LOW_32_MASK = np.uint64(2**32 - 1)
# Break hash ties by a scrambled position to keep the tree shallow for repetitive text.
_SCRAMBLE = np.uint64(0x9E3779B1)
_UNSCRAMBLE = np.uint64(pow(int(_SCRAMBLE), -1, 2**32))


class CompactWindows(NamedTuple):
    """Ranges of passage starts, ``first`` to ``last``, that share the min-hash at ``pivot``."""

    rows: np.ndarray
    pivot: np.ndarray
    first: np.ndarray
    last: np.ndarray


class Forest:
    """Layout of texts in a flat token array, used to build all their Cartesian trees at once."""

    def __init__(self, offsets: np.ndarray, sizes: np.ndarray, span: int):
        self._origins = offsets[:-1]
        self._sizes = sizes
        self._span = span
        self._ties = (
            concat_ranges(0, np.diff(offsets)).view(np.uint64) * _SCRAMBLE
            & _LOW_32_MASK
        )

    def windows(self, hashes: np.ndarray) -> CompactWindows:
        """Compute compact windows breadth-first, pruning ranges shorter than one passage."""
        keys = np.append(
            hashes & ~_LOW_32_MASK | self._ties[: len(hashes)], _LOW_32_MASK
        )
        rows = np.arange(len(self._sizes))
        nodes = np.array([rows, np.zeros_like(rows), self._sizes])
        levels = [np.empty((4, 0), np.int64)]
        while (nodes := nodes[:, nodes[2] - nodes[1] >= self._span]).size:
            rows, start, end = nodes
            min_keys = np.minimum.reduceat(
                keys, (nodes[1:] + self._origins[rows]).ravel("F")
            )[::2]
            pivot = (min_keys * _UNSCRAMBLE & _LOW_32_MASK).view(np.int64)
            first = np.maximum(start, pivot - self._span + 1)
            levels.append(
                np.array([rows, pivot, first, np.minimum(pivot, end - self._span)])
            )
            nodes = np.stack(
                [[rows, start, pivot], [rows, pivot + 1, end]], axis=2
            ).reshape(3, -1)
        return CompactWindows(*np.hstack(levels))
