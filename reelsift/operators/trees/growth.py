"""Tree hyperparameters and the node state for level-wise tree growth."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelsift.operators.blocks import Block, to_lists
from reelsift.operators.splits import LEAF, Splits
from reelsift.operators.trees.gini import compute_purity

# Node i has children 2i and 2i + 1 while those IDs stay below this limit, i.e. up to depth 61.
_FIRST_HASHED_ID = 2**62


@dataclass(frozen=True)
class TreeSpec:
    """Hyperparameters for one tree. Nodes with fewer than `min_split` rows are not split."""

    # None means unlimited depth.
    max_depth: int | None = None
    min_split: int = 2
    # Features the tree may split on. Defaults to all features.
    features: tuple[str, ...] | None = None
    # Random forests sample this many features for each split and bootstrap the rows.
    features_per_split: int | None = None
    bootstrap: bool = False


def _hash(*keys: np.ndarray | int) -> np.ndarray:
    """Hash integers to 64 bits using the SplitMix64 finalizer."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = state + np.asarray(key).astype(np.uint64) + 0x9E3779B97F4A7C15
        state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
        state = (state ^ (state >> 27)) * 0x94D049BB133111EB
        state ^= state >> 31
    return state


def hash_to_uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Hash integers to floats uniformly distributed in [0, 1)."""
    return (_hash(*keys) >> 11).astype(np.int64) / 2.0**53


def get_left_child_ids(node_ids: np.ndarray) -> np.ndarray:
    """Return each node's left child ID, which is even. The right child's ID is one higher.

    If doubling would overflow, the ID is a hash of the parent ID, so depth is unlimited.
    """
    child_ids = 2 * node_ids
    if len(overflow_idx := np.flatnonzero(node_ids >= _FIRST_HASHED_ID // 2)):
        child_ids[overflow_idx] = _FIRST_HASHED_ID + 2 * (
            _hash(node_ids[overflow_idx]) >> 3
        ).astype(np.int64)
    return child_ids


class TreeParams:
    """Hyperparameters for multiple trees, stored as arrays indexed by tree."""

    def __init__(
        self, specs: Sequence[TreeSpec], feature_names: Sequence[str], seed: int = 0
    ):
        self.seed = seed
        self.bootstrap = [spec.bootstrap for spec in specs]
        depths = (spec.max_depth for spec in specs)
        self.max_depth = np.array(
            [np.inf if depth is None else depth for depth in depths]
        )
        self.min_split = np.array([spec.min_split for spec in specs])
        self.allowed = np.array(
            [np.isin(feature_names, spec.features or feature_names) for spec in specs]
        )
        self.width = self.allowed.sum(axis=1)
        self.draws = np.array(
            [spec.features_per_split or len(feature_names) for spec in specs]
        )
        self.draws_features = bool((self.draws < self.width).any())


class TreeBuilder:
    """Grows trees level by level from a set of roots, storing the nodes as parallel arrays."""

    def __init__(self, params: TreeParams, **roots: np.ndarray):
        """Initialize from root arrays `tree`, `node_id`, `depth`, `counts` and `parent_rows`."""
        self.rules = params
        self.nodes = self._unsplit(roots)

    @staticmethod
    def _unsplit(nodes: Block) -> Block:
        num_nodes = len(nodes["tree"])
        row_counts = nodes["counts"].sum(axis=1)
        return {
            **nodes,
            "rows": row_counts,
            "is_mixed": nodes["counts"].max(axis=1, initial=0) < row_counts,
            "attempts": np.zeros(num_nodes, np.int64),
            "feature": np.full(num_nodes, LEAF),
            "threshold": np.zeros(num_nodes),
            "left": np.zeros(num_nodes, np.int64),
        }

    def splits(self) -> Splits:
        """Return the splits that route rows to the current leaves."""
        return Splits(
            self.nodes["feature"], self.nodes["threshold"], self.nodes["left"]
        )

    def open_nodes(self) -> np.ndarray:
        """Return the indices of leaves that are still eligible for splitting."""
        nodes, params = self.nodes, self.rules
        leaves = np.flatnonzero((nodes["feature"] == LEAF) & nodes["is_mixed"])
        tree_ids = nodes["tree"][leaves]
        return leaves[
            (nodes["depth"][leaves] < params.max_depth[tree_ids])
            & (nodes["rows"][leaves] >= params.min_split[tree_ids])
            & (
                nodes["attempts"][leaves] * params.draws[tree_ids]
                < params.width[tree_ids]
            )
        ]

    def slots(self, node_idx: np.ndarray) -> np.ndarray:
        """Return each node's slot: its position in `node_idx`, or -1 if absent."""
        slots = np.full(len(self.nodes["tree"]), -1)
        slots[node_idx] = np.arange(len(node_idx))
        return slots

    def candidates(self, node_idx: np.ndarray) -> np.ndarray:
        """Return a [feature, slot] mask of the features to evaluate next for the given nodes.

        With feature subsampling, each node has its own random feature order and advances to the
        next subset whenever the current one yields no split.
        """
        params = self.rules
        tree_ids = self.nodes["tree"][node_idx]
        allowed = params.allowed[tree_ids]
        sample_sizes = params.draws[tree_ids, None]
        if (params.draws[tree_ids] >= params.width[tree_ids]).all():
            return allowed.T
        node_ids = self.nodes["node_id"][node_idx, None]
        features = np.arange(allowed.shape[1])
        random_keys = np.where(
            allowed,
            hash_to_uniform(params.seed, tree_ids[:, None], node_ids, features),
            1.0,
        )
        start = self.nodes["attempts"][node_idx, None] * sample_sizes
        window = np.minimum(
            np.hstack([start, start + sample_sizes - 1]), len(features) - 1
        )
        min_key, max_key = np.take_along_axis(
            np.sort(random_keys, axis=1), window, axis=1
        ).T
        return allowed.T & (min_key <= random_keys.T) & (random_keys.T <= max_key)

    def split(self, node_idx: np.ndarray, best_splits: Block | None) -> None:
        """Record a split attempt for the given nodes and add children for those with a split."""
        nodes = self.nodes
        nodes["attempts"][node_idx] += 1
        if best_splits is None:
            return
        parents = node_idx[best_splits["slot"]]
        nodes["feature"][parents] = best_splits["feature"]
        nodes["threshold"][parents] = best_splits["threshold"]
        nodes["left"][parents] = len(nodes["tree"]) + 2 * np.arange(len(parents))

        left_counts = best_splits["left_counts"]
        child_counts = np.hstack([left_counts, nodes["counts"][parents] - left_counts])
        parents = np.repeat(parents, 2)
        children = self._unsplit(
            {
                "tree": nodes["tree"][parents],
                "node_id": get_left_child_ids(nodes["node_id"][parents])
                + np.arange(len(parents)) % 2,
                "depth": nodes["depth"][parents] + 1,
                "counts": child_counts.reshape(-1, nodes["counts"].shape[1]),
                "parent_rows": nodes["rows"][parents],
            }
        )
        self.nodes = {
            name: np.concatenate([nodes[name], children[name]]) for name in nodes
        }

    def restrict(self, params: TreeParams) -> None:
        """Switch to `params` that allow fewer features, pruning splits on the excluded ones."""
        nodes, self.rules = self.nodes, params
        is_internal = nodes["feature"] != LEAF
        pruned_idx = np.flatnonzero(
            is_internal & ~params.allowed[nodes["tree"], nodes["feature"]]
        )
        keep_mask = np.ones(len(is_internal), bool)
        frontier = pruned_idx
        while len(frontier):
            frontier = np.union1d(nodes["left"][frontier], nodes["left"][frontier] + 1)
            keep_mask[frontier] = False
            frontier = frontier[is_internal[frontier]]
        (
            nodes["feature"][pruned_idx],
            nodes["attempts"][pruned_idx],
            nodes["left"][pruned_idx],
        ) = (LEAF, 0, 0)
        nodes["left"] = (np.cumsum(keep_mask) - 1)[nodes["left"]]
        self.nodes = {name: column[keep_mask] for name, column in nodes.items()}

    def decreases(self) -> np.ndarray:
        """Return each node's Gini impurity decrease weighted by row count, or 0 for a leaf."""
        left = self.nodes["left"]
        purity = compute_purity(self.nodes["counts"].T.astype(np.float64))
        gains = purity[left] + purity.take(left + 1, mode="clip") - purity
        return np.where(self.nodes["feature"] == LEAF, 0.0, np.maximum(gains, 0.0))

    def table(self, subtree: int) -> pa.Table:
        """Return an Arrow table with one row per node."""
        nodes = self.nodes
        counts = nodes["counts"]
        left = nodes["left"]
        is_leaf = nodes["feature"] == LEAF
        return pa.table(
            {
                "tree": nodes["tree"].astype(np.int32),
                "node_id": nodes["node_id"],
                "depth": nodes["depth"].astype(np.int32),
                "subtree": np.full(len(left), subtree),
                "feature": pa.array(nodes["feature"], pa.int32(), mask=is_leaf),
                "threshold": pa.array(nodes["threshold"], mask=is_leaf),
                "class_counts": to_lists(
                    counts.ravel(), np.full(len(left), counts.shape[1])
                ),
                "rows": nodes["rows"],
                "parent_rows": nodes["parent_rows"],
                "decrease": self.decreases(),
            }
        )
