"""A hierarchical index that finds 64-bit fingerprints within a Hamming distance of each other.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Fingerprints adjacent in Gray code order share most bits. They are grouped
recursively under parent nodes that store their common bits, and each node keeps only the bits not
covered by its parent. A search accumulates the Hamming distance as it descends and prunes a subtree
as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import counts_to_row_indices, concat_ranges, run_start_mask

FANOUT = 4

# A search frontier with more (fingerprint, node) pairs than this is split in half.
FRONTIER_SIZE = 1 << 18


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class Level(NamedTuple):
    """The nodes at one tree level. ``child_offsets`` groups them by parent."""

    child_offsets: np.ndarray
    masks: np.ndarray
    patterns: np.ndarray
    first_leaves: np.ndarray


class GrayIndex:
    """Hamming distance index with one tree of fingerprints per bucket."""

    def __init__(self, buckets: np.ndarray, fingerprints: np.ndarray) -> None:
        order = np.lexsort((gray_rank(fingerprints), buckets))
        self.fingerprints = fingerprints[order]
        self.trees = np.cumsum(run_start_mask(buckets[order])) - 1
        self.levels: list[Level] = []

        and_bits = or_bits = self.fingerprints
        first_leaves = np.arange(len(order))
        widths = np.bincount(self.trees)
        while len(first_leaves) > len(widths):
            group_starts = np.flatnonzero(concat_ranges(0, widths) % FANOUT == 0)
            offsets = np.append(group_starts, len(first_leaves))
            patterns = and_bits
            common_mask = ~(and_bits ^ or_bits)
            and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            masks = common_mask & np.repeat(and_bits ^ or_bits, np.diff(offsets))
            self.levels.insert(0, Level(offsets, masks, patterns, first_leaves))
            first_leaves = first_leaves[group_starts]
            widths = -(-widths // FANOUT)

    def components(self, max_distance: int) -> np.ndarray:
        """Label each entry of ``fingerprints`` with the first one in its connected component."""
        roots = np.arange(len(self.fingerprints))
        for left, right in self._near_pairs(max_distance):
            while (unmerged := roots[left] != roots[right]).any():
                left = roots[left[unmerged]]
                right = roots[right[unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparents := roots[roots], roots):
                    roots = grandparents
        return self.fingerprints[roots]

    def _near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (leaf, earlier leaf) pairs in the same tree within ``max_distance``."""
        leaves = np.arange(len(self.fingerprints))
        stack = [(0, leaves, self.trees, np.zeros(len(leaves), dtype=np.uint8))]
        while stack:
            depth, queries, nodes, distances = stack.pop()
            if depth == len(self.levels):
                yield queries, nodes
            elif len(queries) > FRONTIER_SIZE:
                halves = (
                    np.array_split(array, 2) for array in (queries, nodes, distances)
                )
                stack += [(depth, *half) for half in zip(*halves)]
            else:
                level = self.levels[depth]
                counts = level.child_offsets[nodes + 1] - level.child_offsets[nodes]
                parents, nodes = counts_to_row_indices(counts), concat_ranges(
                    level.child_offsets[nodes], counts
                )
                queries = queries[parents]
                diff_bits = (
                    self.fingerprints[queries] ^ level.patterns[nodes]
                ) & level.masks[nodes]
                distances = distances[parents] + np.bitwise_count(diff_bits)
                is_candidate = (distances <= max_distance) & (
                    level.first_leaves[nodes] < queries
                )
                stack.append(
                    (
                        depth + 1,
                        queries[is_candidate],
                        nodes[is_candidate],
                        distances[is_candidate],
                    )
                )
