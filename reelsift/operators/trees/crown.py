"""First training phase: grow the top tree by splitting large nodes level by level across all trees.

Tasks compute partial class counts per node and value, Spark shuffles them by node, and only each
node's best split is collected. High-cardinality features need a second pass, rarely more, over the
ranges that could contain a better split (`narrowing`). Splits are exact, so the result does not
depend on where the top tree ends. Rows are not shuffled until a tree has hundreds of large nodes.
"""

from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa

from reelsift.operators.blocks import (
    PACKED_SCHEMA,
    Block,
    concatenate,
    map_partitions,
    serialize_blocks,
    deserialize_blocks,
)
from reelsift.operators.splits import LEAF
from reelsift.operators.trees import narrowing, tallies
from reelsift.operators.trees.gini import choose_splits, build_class_histogram
from reelsift.operators.trees.growth import TreeBuilder, TreeParams
from reelsift.operators.trees.model import MAX_TOP_TREE_NODES
from reelsift.operators.trees.training_data import TrainingData, compute_row_weights
from reelsift.runtime import TooManyValuesError, release_shuffles, get_task_count

# Below this row count, another table scan costs more than building the subtree in one task.
MIN_SUBTREE_ROWS = 50_000
# Repartition rows by node whenever the number of open nodes grows by this factor.
REGROUP_AT_GROWTH = 256


class TopTreeRouter:
    """Routes training rows to the `chosen` leaves of a top tree within a task."""

    def __init__(self, crown: TreeBuilder, chosen: np.ndarray):
        self.rules = crown.rules
        self.slots = crown.slots(chosen)
        self.splits = crown.splits().leading_to(chosen)
        tree_ids = crown.nodes["tree"]
        is_root = crown.nodes["node_id"] == 1
        roots = np.flatnonzero(is_root & np.isin(tree_ids, tree_ids[chosen]))
        self.roots = dict(zip(tree_ids[roots], roots))

    def route(self, block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row slots and weights per tree. A slot is the row's leaf index in `chosen`, or -1.

        Trees in which no row of the block reaches a chosen leaf are skipped.
        """
        for tree_id, root in self.roots.items():
            weights = compute_row_weights(block, self.rules, tree_id)
            slots = np.full(len(weights), -1)
            stack = [(root, np.flatnonzero(weights > 0))]
            while stack:
                node, rows = stack.pop()
                feature = self.splits.feature[node]
                left = self.splits.left[node]
                if feature != LEAF and len(rows):
                    is_right = block["features"].exceeds(
                        feature, self.splits.threshold[node], rows
                    )
                    stack += [
                        (left, rows.compress(~is_right)),
                        (left + 1, rows.compress(is_right)),
                    ]
                elif self.slots[node] >= 0:
                    slots[rows] = self.slots[node]
            if slots.max() >= 0:
                yield slots, weights


def grow_top_tree(
    data: TrainingData, params: TreeParams, tree_ids: np.ndarray
) -> TreeBuilder:
    """Split the root of each tree in `tree_ids`, then every node that is too large for one task."""
    num_classes = len(data.examples.classes)

    def count_classes(block: Block) -> np.ndarray:
        weights = (compute_row_weights(block, params, tree_id) for tree_id in tree_ids)
        return np.array(
            [np.bincount(block["label"], w, num_classes) for w in weights], np.int64
        )

    counts = data.blocks.aggregate(count_classes, add)
    root_sizes = counts.sum(axis=1)
    roots = {
        "tree": tree_ids,
        "node_id": np.ones_like(tree_ids),
        "depth": np.zeros_like(tree_ids),
    }
    return extend_top_tree(
        data, TreeBuilder(params, **roots, counts=counts, parent_rows=root_sizes)
    )


def extend_top_tree(data: TrainingData, crown: TreeBuilder) -> TreeBuilder:
    """Split the top tree's open nodes until each remaining one fits in a single task."""
    root_sizes = crown.nodes["rows"][crown.nodes["node_id"] == 1]
    rows_per_core = root_sizes.sum() // get_task_count(data.blocks.table.sparkSession)
    max_rows = min(data.rows_per_task, max(rows_per_core, MIN_SUBTREE_ROWS))
    nodes_at_last_repartition = max(len(root_sizes), len(crown.open_nodes()))
    while True:
        nodes, frontier = crown.nodes, crown.open_nodes()
        if len(frontier) >= REGROUP_AT_GROWTH * nodes_at_last_repartition:
            data.regroup(crown.splits())
            nodes_at_last_repartition = len(frontier)
        to_split = frontier[
            (nodes["rows"][frontier] > max_rows) | (nodes["node_id"][frontier] == 1)
        ]
        if not len(to_split):
            return crown
        if len(nodes["tree"]) + 2 * len(to_split) > MAX_TOP_TREE_NODES:
            raise TooManyValuesError(
                "The tree has too many large nodes; lower its max_depth."
            )
        crown.split(to_split, _best_splits(data, crown, to_split))


def _best_splits(
    data: TrainingData, crown: TreeBuilder, chosen: np.ndarray
) -> Block | None:
    """Find the best split for each splittable node in `chosen`."""
    router = TopTreeRouter(crown, chosen)
    node_counts = crown.nodes["counts"][chosen]
    candidates, (_, quantiles) = crown.candidates(chosen), data.cuts
    ranges = narrowing.build_initial_ranges(candidates, list(quantiles), node_counts)
    splits = []
    while candidates is not None or len(ranges["slot"]):
        results = _run_split_search_pass(data, router, node_counts, ranges, candidates)
        if not results:
            break
        splits = [
            narrowing.select_best_splits(
                concatenate([*splits, *(best for best, _ in results)])
            )
        ]
        open_ranges = [remaining for _, remaining in results if remaining is not None]
        if not open_ranges:
            break
        ranges = narrowing.prune_ranges(
            concatenate(open_ranges), splits[0], len(chosen)
        )
        candidates = None
    return splits[0] if splits else None


def _run_split_search_pass(
    data: TrainingData,
    router: TopTreeRouter,
    node_counts: np.ndarray,
    ranges: Block,
    candidates: np.ndarray | None,
) -> list[tuple[Block, Block | None]]:
    """Return (splits, refined ranges) pairs. `candidates` is only set on a node's first pass."""
    bins, quantiles = data.cuts
    is_first_pass = candidates is not None
    shape = (len(bins.feature), node_counts.shape[1])
    edges = quantiles if is_first_pass else None

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for block in deserialize_blocks(batches):
            by_row = router.rules.draws_features
            labels = block["label"]
            entries = None
            for slots, weights in router.route(block):
                yield from narrowing.count_cells(block, slots, weights, ranges, edges)
                if is_first_pass:
                    entries = entries or bins.entries(block["features"], by_row)
                    hist = build_class_histogram(
                        entries, slots, candidates, labels, weights, shape
                    )
                    cells = dict.fromkeys(
                        ("cell", "low", "high"), hist.pop("bin") * 1.0
                    )
                    yield {"part": -1 - hist.pop("slot")} | cells | hist

    def find_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in tallies.merge_partial_counts(batches):
            if cells["part"][0] >= 0:
                yield serialize_blocks(
                    [narrowing.search_cells(cells, ranges, node_counts)]
                )
            else:
                cells |= {
                    "slot": -1 - cells["part"],
                    "bin": cells["cell"].astype(np.int64),
                }
                yield serialize_blocks(
                    [(choose_splits(cells, node_counts, bins), None)]
                )

    # `part` identifies a high-cardinality feature range or, as -1 - slot, a node's other features.
    num_parts = len(ranges["slot"]) + is_first_pass * len(node_counts)
    blocks_df = data.blocks.table
    max_tasks = get_task_count(blocks_df.sparkSession, data.blocks.partitions)
    partial_counts_df = (
        map_partitions(
            blocks_df,
            lambda batches: tallies.pack_partial_counts(
                compute_partial_counts(batches)
            ),
            tallies.PARTIAL_COUNTS_SCHEMA,
        )
        .repartitionById(
            min(num_parts // tallies.PARTS_PER_GROUP + 1, max_tasks), "group"
        )
        .sortWithinPartitions("group")
    )
    splits_df = map_partitions(partial_counts_df, find_splits, PACKED_SCHEMA)
    results = list(deserialize_blocks([splits_df.toArrow()]))
    release_shuffles(splits_df)
    return results
