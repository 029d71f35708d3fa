"""Array-backed binary trees of threshold splits, shared by decision trees and neighbour search."""

from dataclasses import dataclass

import numpy as np

LEAF = -1


@dataclass(frozen=True)
class Splits:
    """Node i routes a row to `left[i]` if its value for `feature[i]` is at most `threshold[i]`.

    Other rows go to the right child, `left[i] + 1`. Leaves have their feature set to `LEAF`.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    def parents(self) -> np.ndarray:
        """Return each node's parent index, or -1 for a root."""
        internal_nodes = np.flatnonzero(self.feature != LEAF)
        parents = np.full(len(self.feature), -1)
        parents[self.left[internal_nodes]] = parents[self.left[internal_nodes] + 1] = (
            internal_nodes
        )
        return parents

    def leading_to(self, leaves: np.ndarray) -> "Splits":
        """Return a pruned copy in which only ancestors of `leaves` split, keeping node indices."""
        parents = self.parents()
        is_ancestor = np.zeros(len(self.feature), bool)
        nodes = leaves
        while len(nodes := np.setdiff1d(parents[nodes], [-1])):
            is_ancestor[nodes] = True
        return Splits(
            np.where(is_ancestor, self.feature, LEAF), self.threshold, self.left
        )

    def step(
        self, features: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the child that each of `rows` is routed to from its current internal node."""
        values = features.ravel().take(rows * features.shape[1] + self.feature[nodes])
        return self.left[nodes] + (values > self.threshold[nodes])

    def descend(
        self,
        features: np.ndarray,
        start_nodes: np.ndarray | int,
        rows: np.ndarray | None = None,
    ) -> np.ndarray:
        """Traverse from `start_nodes` and return the leaf for each of `rows` (default: all)."""
        rows = np.arange(len(features)) if rows is None else rows
        nodes = np.broadcast_to(start_nodes, len(rows)).astype(np.int64)
        active = np.flatnonzero(self.feature[nodes] != LEAF)
        while len(active):
            children = self.step(features, rows[active], nodes[active])
            nodes[active] = children
            active = active[self.feature[children] != LEAF]
        return nodes
