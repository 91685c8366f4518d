"""Deep-shallow suffix sorting, based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array
Construction Algorithm" (2004).

Multikey quicksort orders suffixes by their leading bytes, where most of them differ. The remaining ties
share a long prefix and are sorted with blind tries, which avoid stepping through it byte by byte. Each
step is vectorized with NumPy across all unresolved groups.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WORD_BYTES = 8
SHALLOW_DEPTH = 24


def to_uint64_words(text: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset as a big-endian uint64, which preserves lexicographic order."""
    return np.ndarray((len(text) - WORD_BYTES + 1,), ">u8", text, strides=(1,))


class SuffixArray:
    """The suffixes of `text` at `starts`, sorted within their buckets by their first `depth` bytes.

    `buckets` holds one label per suffix, and equal labels must be contiguous. `order` holds the sorted
    suffix indices, and `heads` is true at the start of each run of equal suffixes.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
    ):
        self._text, self._starts = text, starts
        self._edges = np.ones(len(starts) + 1, bool)
        self._edges[1:-1] = buckets[1:] != buckets[:-1]
        self.order, self.heads = np.arange(len(starts)), self._edges[:-1]
        shallow_depth = min(SHALLOW_DEPTH, depth // WORD_BYTES * WORD_BYTES)
        if shallow_depth:
            self._multikey_quicksort(shallow_depth)
        if depth > shallow_depth:
            self._order_by_blind_tries(shallow_depth, depth)

    def _multikey_quicksort(self, shallow_depth: int) -> None:
        """Three-way partition each group around a pivot word, advancing the equal partition to the next word."""
        words = to_uint64_words(self._text)
        positions = np.flatnonzero(self._tied(np.arange(len(self.order))))
        depths = np.zeros(len(positions), np.int64)
        while len(positions):
            group_starts, sizes, group_ids = self._groups(positions)
            keys = words[self._starts[self.order[positions]] + depths].astype(np.uint64)
            pivots = keys[group_starts + sizes // 2][group_ids]
            partitions = (keys >= pivots).astype(np.int64) + (keys > pivots)
            depths = (depths + WORD_BYTES * (partitions == 1))[
                self._split(positions, group_ids, partitions)
            ]
            unresolved = (depths < shallow_depth) & self._tied(positions)
            positions = positions[unresolved]
            depths = depths[unresolved]

    def _order_by_blind_tries(self, shallow_depth: int, depth: int) -> None:
        """Sort each tied group by building a blind trie level by level, keeping its leaves in order.

        Each node tracks only the skip length to the first byte where its suffixes differ, and
        branches on that byte. Suffixes that are equal up to `depth` share a leaf.
        """
        width = depth - shallow_depth
        windows = sliding_window_view(self._text, width)
        positions = np.flatnonzero(self._tied(np.arange(len(self.order))))
        while len(positions):
            group_starts, _, node_ids = self._groups(positions)
            tails = windows[self._starts[self.order[positions]] + shallow_depth]
            mismatches = np.ones((len(positions), width + 1), bool)
            np.not_equal(tails[1:], tails[:-1], out=mismatches[1:, :width])
            lcp_lengths = mismatches.argmax(axis=1)
            lcp_lengths[group_starts] = width
            skip_lengths = np.minimum.reduceat(lcp_lengths, group_starts)[node_ids]
            branching = np.flatnonzero(skip_lengths < width)
            positions = positions[branching]
            self._split(
                positions,
                node_ids[branching],
                tails[branching, skip_lengths[branching]],
            )
            positions = positions[self._tied(positions)]

    def _tied(self, positions: np.ndarray) -> np.ndarray:
        return ~(self._edges[positions] & self._edges[positions + 1])

    def _groups(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each group's start index in `positions`, each group's size, and each position's group ID."""
        group_starts = np.flatnonzero(self._edges[positions])
        sizes = np.diff(group_starts, append=len(positions))
        return group_starts, sizes, np.repeat(np.arange(len(group_starts)), sizes)

    def _split(
        self, positions: np.ndarray, group_ids: np.ndarray, branch_keys: np.ndarray
    ) -> np.ndarray:
        """Partition each group by the one-byte `branch_keys` in ascending order and return the applied permutation."""
        sort_keys = group_ids * 256 + branch_keys
        permutation = np.argsort(sort_keys, kind="stable")
        sort_keys = sort_keys[permutation]
        self.order[positions] = self.order[positions[permutation]]
        self._edges[positions[1:]] = sort_keys[1:] != sort_keys[:-1]
        return permutation
