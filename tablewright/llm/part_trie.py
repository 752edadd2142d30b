"""A lexicographic trie of distinct subvectors for nearest-codeword search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Number of adjacent nodes processed per batch, sized to keep their distance vectors in the CPU cache.
RUN_NODES = 2048


@dataclass(frozen=True)
class PartTrie:
    """A trie with one level per dimension, stored as its leaves in lexicographic order.

    Leaf ``i`` is the subvector ``leaves[i]``, which occurs ``weights[i]`` times. ``shared[i]`` is the length
    of its common prefix with the previous leaf, which is also the number of nodes the two share.
    """

    leaves: np.ndarray
    weights: np.ndarray
    shared: np.ndarray

    @classmethod
    def build(cls, subvectors: np.ndarray) -> tuple[PartTrie, np.ndarray]:
        """Build a trie from the rows of an integer matrix and return it with each row's leaf index."""
        order = np.lexsort(subvectors.T[::-1])
        sorted_rows = subvectors[order]
        differs = np.ones(subvectors.shape, bool)
        differs[1:] = sorted_rows[1:] != sorted_rows[:-1]
        is_new_leaf = differs.any(axis=1)
        starts = np.flatnonzero(is_new_leaf)
        leaf_indices = np.empty(len(subvectors), np.intp)
        leaf_indices[order] = np.cumsum(is_new_leaf) - 1
        return (
            cls(
                sorted_rows[starts],
                np.diff(starts, append=len(subvectors)),
                differs[starts].argmax(axis=1),
            ),
            leaf_indices,
        )

    def nearest(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's nearest codeword index and squared distance. Ties resolve to the lowest index."""
        codes = np.empty(len(self.leaves), np.intp)
        errors = np.empty(len(self.leaves), np.int64)
        for leaf_indices, distances in self._depth_first(codebook):
            codes[leaf_indices] = nearest_codes = distances.argmin(axis=1)
            errors[leaf_indices] = distances[
                np.arange(len(nearest_codes)), nearest_codes
            ]
        return codes, errors

    def weighted_sums(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the subvectors nearest to each codeword, including duplicates."""
        codes, _ = self.nearest(codebook)
        counts = np.zeros(len(codebook), np.int64)
        sums = np.zeros(codebook.T.shape, np.int64)
        np.add.at(counts, codes, self.weights)
        for dim_sums, dim_values in zip(sums, self.leaves.T):
            np.add.at(dim_sums, codes, dim_values * self.weights)
        return counts, sums.T

    def _depth_first(
        self, codebook: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of leaf indices, in order, with their squared distances to all codewords.

        A node's distances are its parent's plus those of its own dimension, so each prefix is computed
        once regardless of how many subvectors share it. A node is identified by the index of its first leaf.
        """
        codebook_by_dim = np.ascontiguousarray(codebook.T, np.int64)
        root = np.zeros(1, np.intp)
        stack = [
            (0, root, len(self.leaves), np.zeros((1, len(codebook)), np.int64), root)
        ]
        while stack:
            depth, nodes, end, parent_distances, parents = stack.pop()
            distances = parent_distances[parents]
            if depth:
                distances += np.square(
                    self.leaves[nodes, depth - 1, None] - codebook_by_dim[depth - 1]
                )
            if depth == len(codebook_by_dim):
                yield nodes, distances
                continue
            children = nodes[0] + np.flatnonzero(self.shared[nodes[0] : end] <= depth)
            parents = np.searchsorted(nodes, children, "right") - 1
            for start in reversed(range(0, len(children), RUN_NODES)):
                batch = slice(start, start + RUN_NODES)
                stack.append(
                    (depth + 1, children[batch], end, distances, parents[batch])
                )
                end = children[start]
