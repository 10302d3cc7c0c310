"""Task-local union-find that reduces an edge list to at most one edge per node."""

import numpy as np


class UnionFind:
    """Disjoint sets over nodes ``0 .. size - 1``; ``roots`` maps each node to its set's minimum."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]``, vectorized over ``i``."""
        while True:
            left, right = self.roots[left], self.roots[right]
            disjoint = left != right
            if not disjoint.any():
                return
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def forest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root nodes and their roots."""
        nodes = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return nodes, self.roots[nodes]
