"""Train multiple decision trees with the two-phase PLANET algorithm (Panda et al., 2009).

The *top tree* consists of the large nodes, which are split using full table scans. Below it are
*subtrees*, each small enough to be trained in a single task. All trees share the scans. Subtree
rows are shuffled in small batches of trees, and each shuffle is released before later batches run.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row

from reelsift.operators.examples import Examples
from reelsift.operators.splits import LEAF
from reelsift.operators.trees.crown import extend_top_tree, grow_top_tree
from reelsift.operators.trees.growth import TreeBuilder, TreeParams, TreeSpec
from reelsift.operators.trees.model import (
    MAX_TOP_TREE_NODES,
    NODE_SCHEMA,
    Trees,
    sum_impurity_decrease,
    compute_mean_importances,
)
from reelsift.operators.trees.subtrees import Subtrees, compute_feature_gains
from reelsift.operators.trees.training_data import TrainingData
from reelsift.runtime import (
    cached,
    create_local_table,
    materialize,
    release_shuffles,
    run_concurrently,
    settle,
)

# A shuffle contains one copy of the rows per tree. Two shuffles run concurrently so that cores do
# not sit idle waiting for straggler tasks.
TREES_PER_SHUFFLE = 4
_MAX_CONCURRENT_SHUFFLES = 2
# Skewed splits produce subtrees well below the size limit, and each adds two top-tree nodes.
_TOP_TREE_NODES_PER_FULL_TASK = 8


def grow_trees(
    examples: Examples,
    specs: Sequence[TreeSpec],
    row_filters: Sequence[Column] = (),
    seed: int = 42,
) -> Trees:
    """Train one tree per spec. Tree i uses the rows matching `row_filters[i]` (default: all)."""
    node_dfs = _grow_in_batches(examples, specs, row_filters, seed, settle)
    node_dfs = node_dfs or [
        create_local_table(examples.rows.sparkSession, [], NODE_SCHEMA)
    ]
    return Trees(
        reduce(DataFrame.union, node_dfs), examples.feature_names, examples.classes
    )


def compute_tree_importances(
    examples: Examples, specs: Sequence[TreeSpec], seed: int = 42
) -> dict[str, float]:
    """Return the same result as `grow_trees(...).importances()` without persisting the nodes."""

    def collect_totals(nodes: DataFrame) -> list[Row]:
        totals = sum_impurity_decrease(nodes)
        rows = totals.collect()
        release_shuffles(totals)
        return rows

    parts = _grow_in_batches(examples, specs, (), seed, collect_totals)
    return compute_mean_importances(
        [row for part in parts for row in part], examples.feature_names
    )


def _grow_in_batches[T](
    examples: Examples,
    specs: Sequence[TreeSpec],
    row_filters: Sequence[Column],
    seed: int,
    process_nodes: Callable[[DataFrame], T],
) -> list[T]:
    """Train trees in batches and return the result of `process_nodes` for each batch's nodes."""
    if not examples.size:
        return []

    def grow_subtrees(top_tree: TreeBuilder, tree_ids: np.ndarray) -> T:
        return process_nodes(Subtrees(data, top_tree, tree_ids).nodes())

    params = TreeParams(specs, examples.feature_names, seed)
    results = []
    with TrainingData(examples, row_filters) as data:
        nodes_per_tree = _TOP_TREE_NODES_PER_FULL_TASK * math.ceil(
            examples.size / data.rows_per_task
        )
        for tree_ids in _batches(
            np.arange(len(specs)), max(MAX_TOP_TREE_NODES // nodes_per_tree, 1)
        ):
            top_tree = grow_top_tree(data, params, tree_ids)
            jobs = [
                partial(grow_subtrees, top_tree, batch)
                for batch in _batches(tree_ids, TREES_PER_SHUFFLE)
            ]
            results += run_concurrently(
                examples.rows.sparkSession, *jobs, at_once=_MAX_CONCURRENT_SHUFFLES
            )
    return results


def _batches(tree_ids: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return np.array_split(tree_ids, math.ceil(len(tree_ids) / batch_size))


class FeatureEliminationTree(ExitStack):
    """A fully grown tree that is refitted as features are eliminated. Use as a context manager.

    Only the branches below splits on a dropped feature are retrained, including those in the top
    tree. The shuffled rows stay cached until the top tree changes.
    """

    def __init__(self, data: TrainingData):
        super().__init__()
        self._data = data
        self._crown: TreeBuilder | None = None
        self._subtrees: Subtrees | None = None
        self._grown: DataFrame | None = None

    def importances(self, features: Sequence[str]) -> dict[str, float]:
        """Refit the tree and return the impurity decrease for each feature.

        `features` must be a subset of the features passed to the previous call.
        """
        names = self._data.examples.feature_names
        tree_ids = np.array([0])
        params = TreeParams([TreeSpec(features=tuple(features))], names)
        if self._crown is None:
            self._deal_rows(grow_top_tree(self._data, params, tree_ids), tree_ids)
        elif not self._crown_keeps_to(params):
            self._crown.restrict(params)
            previous_subtrees = self._subtrees
            retained_node_ids = self._crown.nodes["node_id"]
            self._deal_rows(extend_top_tree(self._data, self._crown), tree_ids)
            self._grown = self._subtrees.inherit(
                previous_subtrees, self._grown, retained_node_ids
            )

        self._grown = materialize(self._subtrees.regrown(params, self._grown))
        subtree_gains = [
            row.decreases for row in self._grown.select("decreases").collect()
        ]
        totals = map(math.fsum, zip(compute_feature_gains(self._crown), *subtree_gains))
        # Round so that the result does not depend on how nodes were partitioned into subtrees.
        gain_by_feature = {
            name: float(f"{total:.10e}") for name, total in zip(names, totals)
        }
        return {name: gain_by_feature[name] for name in features}

    def _deal_rows(self, top_tree: TreeBuilder, tree_ids: np.ndarray) -> None:
        self.close()
        self._crown, self._subtrees = top_tree, Subtrees(self._data, top_tree, tree_ids)
        self.enter_context(cached(self._subtrees.rows))

    def _crown_keeps_to(self, params: TreeParams) -> bool:
        split_features = self._crown.nodes["feature"]
        return params.allowed[0, split_features[split_features != LEAF]].all()
