"""A hierarchical index for Hamming distance searches over the fingerprints of one shard.

Neighbours in Gray code order differ in few bits, so consecutive fingerprints share many. Shared
bits are factored out into a parent node as a mask and a pattern, recursively up to the root (Tang
et al., 2015). A search accumulates the distance top-down and prunes subtrees that exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 4
# Maximum number of (query, node) pairs expanded at once, which bounds a search's memory usage.
_MAX_FRONTIER_SIZE = 1 << 14


class _Level(NamedTuple):
    """Per node: the mask and values of the bits shared across its subtree but not its parent's."""

    mask: np.ndarray
    pattern: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A search tree over one or more 64-bit fingerprints."""

    def __init__(self, fingerprints: np.ndarray):
        codes = fingerprints.view(np.uint64)
        self._order = np.argsort(gray_rank(codes))
        self._codes = codes[self._order]
        ones, zeros = self._codes, ~self._codes
        self._levels: list[_Level] = []
        while len(ones) > 1:
            group_starts = np.arange(0, len(ones), FANOUT)
            parent_ones = np.bitwise_and.reduceat(ones, group_starts)
            parent_zeros = np.bitwise_and.reduceat(zeros, group_starts)
            parent_mask = np.repeat(parent_ones | parent_zeros, FANOUT)[: len(ones)]
            self._levels.append(
                _Level((ones | zeros) & ~parent_mask, ones & ~parent_mask)
            )
            ones, zeros = parent_ones, parent_zeros
        self._levels.append(_Level(ones | zeros, ones))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each fingerprint pair within `max_distance` once, in batches."""
        all_queries = np.arange(len(self._codes))
        root_nodes = np.zeros_like(all_queries)
        stack = [
            (
                len(self._levels) - 1,
                all_queries,
                root_nodes,
                root_nodes.astype(np.uint8),
            )
        ]
        while stack:
            height, queries, nodes, distances = stack.pop()
            mask, pattern = self._levels[height]
            differing_bits = (self._codes[queries] ^ pattern[nodes]) & mask[nodes]
            distances = distances + np.bitwise_count(differing_bits)
            # Only visit nodes that start before the query, so that each pair is found once.
            candidates = np.flatnonzero(
                (distances <= max_distance) & (nodes * FANOUT**height < queries)
            )
            if height == 0:
                yield self._order[queries[candidates]], self._order[nodes[candidates]]
                continue
            for start in range(0, len(candidates), _MAX_FRONTIER_SIZE):
                batch = candidates[start : start + _MAX_FRONTIER_SIZE]
                children = (nodes[batch, None] * FANOUT + np.arange(FANOUT)).ravel()
                in_bounds = children < len(self._levels[height - 1].mask)
                parents = np.repeat(batch, FANOUT)[in_bounds]
                stack.append(
                    (
                        height - 1,
                        queries[parents],
                        children[in_bounds],
                        distances[parents],
                    )
                )

    def groups(self, max_distance: int) -> np.ndarray:
        """Label each fingerprint with the smallest index in its connected component.

        Two fingerprints share an edge if they are within `max_distance`.
        """
        roots = np.arange(len(self._codes))
        for left, right in self.close_pairs(max_distance):
            while (unmerged := roots[left] != roots[right]).any():
                left = roots[left[unmerged]]
                right = roots[right[unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(roots, next_roots := roots[roots]):
                    roots = next_roots
        return roots
