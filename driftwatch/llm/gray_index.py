"""A tree index over Gray-ordered fingerprints for Hamming distance search.

Neighbours in Gray order agree in most of their leading bits. Each node stores the bits common to
its subtree that its parent does not already cover, so a search accumulates distance as it descends
and prunes a subtree as soon as the threshold is exceeded (Tang et al., "Efficient processing of
Hamming-distance-based similarity-search queries over MapReduce", 2015).
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from driftwatch.llm.arrays import run_offsets

FANOUT = 4
_QUERIES_PER_SEARCH = 1024
_VISITS_PER_STEP = 1 << 16


def gray_rank(code: Column) -> Column:
    """Return the rank of a 64-bit code in the Gray sequence, computed as a prefix XOR."""
    shifts = F.array(*(F.lit(1 << power) for power in range(6)))
    return F.aggregate(
        shifts,
        code,
        lambda rank, shift: rank.bitwiseXOR(
            F.call_function("shiftrightunsigned", rank, shift)
        ),
    )


class GrayIndex:
    """An index of unsigned fingerprints, which must be sorted by cell and then by `gray_rank`."""

    def __init__(self, fingerprints: np.ndarray, cells: np.ndarray):
        self._fingerprints = fingerprints
        cell_offsets = run_offsets(cells)
        self._cell_ends = cell_offsets[1:].repeat(np.diff(cell_offsets))

        # Level 0 has one leaf per fingerprint; the last level contains only the root.
        ones, zeros = fingerprints, ~fingerprints
        self.patterns, self.masks = [ones], [ones | zeros]
        while len(ones) > 1:
            num_children, group_starts = len(ones), np.arange(0, len(ones), FANOUT)
            ones, zeros = (
                np.bitwise_and.reduceat(bits, group_starts) for bits in (ones, zeros)
            )
            self.masks[-1] &= ~(ones | zeros).repeat(FANOUT)[:num_children]
            self.patterns.append(ones)
            self.masks.append(ones | zeros)

    def components(self, max_distance: int) -> np.ndarray:
        """Label each fingerprint with the lowest index in its connected component, per cell."""
        labels = np.arange(len(self._fingerprints))
        for start in range(0, len(labels), _QUERIES_PER_SEARCH):
            queries = np.arange(start, min(start + _QUERIES_PER_SEARCH, len(labels)))
            for query, matches in self._new_links(queries, max_distance, labels.copy()):
                _union_components(labels, query, matches)
        return labels

    def _new_links(
        self, queries: np.ndarray, max_distance: int, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield edges from each query to later fingerprints in its cell within ``max_distance``.

        Fingerprints and subtrees already in the query's component are skipped, which avoids
        comparing every pair in a dense cluster.
        """
        label_runs = np.cumsum(np.diff(labels, prepend=-1) != 0)
        root = np.zeros_like(queries)
        stack = [(len(self.masks) - 1, queries, root, root)]
        while stack:
            level, query, node, distance = stack.pop()
            first = np.maximum(node * FANOUT**level, query + 1)
            last = np.minimum((node + 1) * FANOUT**level, self._cell_ends[query]) - 1
            in_range = np.flatnonzero(first <= last)
            query, node, distance, first, last = (
                array[in_range] for array in (query, node, distance, first, last)
            )

            diff_bits = self._fingerprints[query] ^ self.patterns[level][node]
            distance += np.bitwise_count(diff_bits & self.masks[level][node])
            connected = (label_runs[first] == label_runs[last]) & (
                labels[first] == labels[query]
            )
            candidates = np.flatnonzero((distance <= max_distance) & ~connected)
            if level == 0:
                yield query[candidates], node[candidates]
                continue
            for start in range(0, len(candidates), _VISITS_PER_STEP):
                parents = candidates[start : start + _VISITS_PER_STEP]
                children = (node[parents, None] * FANOUT + np.arange(FANOUT)).ravel()
                parent_idx = parents.repeat(FANOUT)
                stack.append(
                    (level - 1, query[parent_idx], children, distance[parent_idx])
                )


def _union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components joined by each edge in place, keeping the smallest label."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels[:] = parent_labels
