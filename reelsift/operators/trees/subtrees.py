"""Second phase of tree training: grow each open top tree node into a subtree in a single task.

Each node has a bounded number of rows, which are shuffled to that task.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reelsift.operators.blocks import (
    PACKED_SCHEMA,
    Block,
    concatenate,
    map_partitions,
    serialize_blocks,
    deserialize_blocks,
)
from reelsift.operators.splits import LEAF, Splits
from reelsift.operators.trees.columns import EncodedFeatures
from reelsift.operators.trees.crown import TopTreeRouter
from reelsift.operators.trees.gini import (
    Bins,
    changes,
    choose_splits,
    build_class_histogram,
)
from reelsift.operators.trees.growth import TreeBuilder, TreeParams
from reelsift.operators.trees.model import TOP_TREE_ID, NODE_SCHEMA
from reelsift.operators.trees.training_data import TrainingData
from reelsift.runtime import release_memory, get_task_count

# Drop rows in finished leaves once the fraction of rows in open nodes falls below this threshold.
_SWEEP_SHARE = 0.7
# Rows are shuffled once per tree, so each feature is downcast to the first lossless dtype here.
_SHUFFLE_DTYPES = ("bool", "uint8", "float32", "float64")


class Subtrees:
    """The open top tree nodes of the given trees, with their rows partitioned by node."""

    def __init__(self, data: TrainingData, top_tree: TreeBuilder, tree_ids: np.ndarray):
        self._crown = top_tree
        self._is_own = np.isin(top_tree.nodes["tree"], tree_ids)
        open_nodes = top_tree.open_nodes()
        open_nodes = open_nodes[self._is_own[open_nodes]]
        # Assign nodes to tasks round-robin, largest first, to balance the load.
        self._waiting = open_nodes[
            np.argsort(-top_tree.nodes["rows"][open_nodes], kind="stable")
        ]
        root_fields = "tree", "node_id", "depth", "counts", "parent_rows"
        self._roots = {
            name: top_tree.nodes[name][self._waiting] for name in root_fields
        }
        required_tasks = math.ceil(
            2 * top_tree.nodes["rows"][open_nodes].sum() / data.rows_per_task
        )
        self._tasks = max(
            min(
                len(open_nodes),
                get_task_count(data.blocks.table.sparkSession, required_tasks),
            ),
            1,
        )
        self.rows = _deal_rows(data, top_tree, self._waiting).repartitionById(
            self._tasks, "slot"
        )

    def nodes(self) -> DataFrame:
        """Return the node table of the complete trees. Subtrees are grown lazily on evaluation."""
        top_tree = self._crown
        params = self._crown.rules
        roots = self._roots

        def fit_subtree(chunks: pa.Table) -> pa.Table:
            subtree = _init_subtree(roots, chunks, params)
            _grow_subtree(subtree, chunks)
            release_memory()
            return subtree.table(subtree=subtree.nodes["node_id"][0])

        finalized_nodes = top_tree.table(subtree=TOP_TREE_ID).filter(
            self._is_own & (top_tree.slots(self._waiting) < 0)
        )
        top_tree_df = self.rows.sparkSession.createDataFrame(
            finalized_nodes, StructType.fromDDL(NODE_SCHEMA)
        )
        if not len(self._waiting):
            return top_tree_df
        return (
            self.rows.groupBy("slot")
            .applyInArrow(fit_subtree, NODE_SCHEMA)
            .union(top_tree_df.coalesce(1))
        )

    def inherit(
        self, previous: "Subtrees", previous_df: DataFrame, node_ids: np.ndarray
    ) -> DataFrame:
        """Select subtrees rooted at `node_ids` from `previous_df`, remapped to current slots."""
        slots = {node_id: slot for slot, node_id in enumerate(self._roots["node_id"])}
        reused_slots = {node_id: slots.get(node_id, -1) for node_id in node_ids}
        slot_mapping = lit(
            [reused_slots.get(node_id, -1) for node_id in previous._roots["node_id"]]
        )
        return previous_df.withColumn(
            "slot", slot_mapping.cast("array<int>")[col("slot")]
        ).filter("slot >= 0")

    def regrown(self, params: TreeParams, previous_df: DataFrame | None) -> DataFrame:
        """Fit each subtree with `params`; return its `slot`, feature `decreases` and packed nodes.

        If `previous_df` holds a result fitted with more features, its still-valid splits are reused.
        """
        roots = self._roots

        def refit_subtree(
            chunks: pa.Table, previous_nodes: pa.Table | None
        ) -> pa.Table:
            subtree = _init_subtree(roots, chunks, params)
            if previous_nodes is not None and len(previous_nodes):
                subtree.nodes = concatenate(list(deserialize_blocks([previous_nodes])))
                subtree.restrict(params)
            _grow_subtree(subtree, chunks)
            release_memory()
            slot = chunks["slot"].chunk(0)[:1]
            decreases = [compute_feature_gains(subtree)]
            return pa.table(
                serialize_blocks([subtree.nodes], slot=slot, decreases=decreases)
            )

        grouped_rows = self.rows.groupBy("slot")
        schema = f"slot int, decreases array<double>, {PACKED_SCHEMA}"
        if previous_df is None:
            return grouped_rows.applyInArrow(
                lambda chunks: refit_subtree(chunks, None), schema
            )
        copartitioned_df = previous_df.repartitionById(self._tasks, "slot")
        return grouped_rows.cogroup(copartitioned_df.groupBy("slot")).applyInArrow(
            refit_subtree, schema
        )


def compute_feature_gains(builder: TreeBuilder) -> np.ndarray:
    """Sum the impurity decrease per feature over all nodes grown so far."""
    num_features = builder.rules.allowed.shape[1]
    return np.bincount(
        builder.nodes["feature"].clip(0), builder.decreases(), num_features
    )


def _deal_rows(
    data: TrainingData, top_tree: TreeBuilder, open_nodes: np.ndarray
) -> DataFrame:
    router = TopTreeRouter(top_tree, open_nodes)

    def pack_rows_by_slot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in deserialize_blocks(batches):
            dtype_codes, packed_columns = _pack_features(block)
            for slots, weights in router.route(block):
                columns = packed_columns | {"weight": weights}
                order = np.flatnonzero(slots >= 0)
                sort_keys = slots.take(order).astype(
                    np.min_scalar_type(len(open_nodes))
                )
                order = order.take(np.argsort(sort_keys, kind="stable"))
                starts = np.flatnonzero(changes(slots.take(order)))
                columns = {
                    name: column.take(order, axis=0) for name, column in columns.items()
                }
                chunks = (
                    (
                        dtype_codes,
                        {name: column[start:stop] for name, column in columns.items()},
                    )
                    for start, stop in pairwise([*starts, len(order)])
                )
                yield serialize_blocks(
                    chunks, slot=pa.array(slots[order[starts]], pa.int32())
                )

    return map_partitions(
        data.blocks.table, pack_rows_by_slot, f"slot int, {PACKED_SCHEMA}"
    )


def _pack_features(block: Block) -> tuple[np.ndarray, Block]:
    """Return each feature's index into `_SHUFFLE_DTYPES` and one feature matrix per dtype."""
    features = block["features"]
    with np.errstate(invalid="ignore", over="ignore"):
        is_lossless = [
            [(values == values.astype(dtype)).all() for values in features.values]
            for dtype in _SHUFFLE_DTYPES
        ]
    dtype_codes = np.argmax(is_lossless, axis=0)
    columns = {}
    for dtype_code, dtype in enumerate(_SHUFFLE_DTYPES):
        feature_idx = np.flatnonzero(dtype_codes == dtype_code)
        columns[dtype] = np.empty((len(block["label"]), len(feature_idx)), dtype)
        for column, feature in zip(columns[dtype].T, feature_idx):
            column[:] = (
                features.values[feature].astype(dtype).take(features.codes[feature])
            )
    return dtype_codes, columns | {
        "bool": np.packbits(columns["bool"], axis=1),
        "label": block["label"],
    }


def _unpack_rows(chunks: pa.Table) -> tuple[EncodedFeatures, np.ndarray, np.ndarray]:
    """Deserialize the features, labels and weights of all rows shuffled to a subtree."""

    def unpack_columns(dtype_codes: np.ndarray, chunk: Block) -> list[np.ndarray]:
        chunk["bool"] = np.unpackbits(
            chunk["bool"], axis=1, count=np.count_nonzero(dtype_codes == 0)
        )
        columns_by_dtype = [
            column for dtype in _SHUFFLE_DTYPES for column in chunk[dtype].T
        ]
        positions = np.argsort(np.argsort(dtype_codes, kind="stable"))
        return [
            chunk["label"],
            chunk["weight"],
            *(columns_by_dtype[position] for position in positions),
        ]

    columns = map(
        np.concatenate,
        zip(*(unpack_columns(*chunk) for chunk in deserialize_blocks([chunks]))),
    )
    labels, weights = next(columns), next(columns)
    return EncodedFeatures(columns), labels, weights


def _init_subtree(roots: Block, chunks: pa.Table, params: TreeParams) -> TreeBuilder:
    slot = chunks["slot"][0].as_py()
    return TreeBuilder(
        params, **{name: column[[slot]] for name, column in roots.items()}
    )


def _grow_subtree(subtree: TreeBuilder, chunks: pa.Table) -> None:
    """Split open nodes level by level until none remain."""
    if not len(open_nodes := subtree.open_nodes()):
        return
    features, labels, weights = _unpack_rows(chunks)
    bins, codes, row_idx = (
        Bins.of(features.values),
        np.stack(features.codes),
        np.arange(len(labels)),
    )
    entries = bins.entries(features, subtree.rules.draws_features)
    shape = len(bins.feature), subtree.nodes["counts"].shape[1]
    bin_offsets = bins.first(np.arange(len(codes)))

    def route_one_level(
        splits: Splits, node_idx: np.ndarray, row_slots: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Return each row's next node, given its slot in `node_idx`. Rows at a leaf stay there."""
        is_internal = splits.feature[node_idx] != LEAF
        split_features = splits.feature[node_idx].clip(0)
        left = np.where(is_internal, splits.left[node_idx], node_idx)
        thresholds = np.where(is_internal, splits.threshold[node_idx], np.inf)
        row_codes = codes.take(
            (split_features * codes.shape[1]).take(row_slots) + row_idx
        )
        values = bins.value.take(
            bin_offsets[split_features].take(row_slots) + row_codes
        )
        return left.take(row_slots) + (values > thresholds.take(row_slots))

    splits = subtree.splits().leading_to(open_nodes)
    leaves = np.zeros_like(row_idx)
    active_rows = row_idx
    internal_nodes = np.flatnonzero(splits.feature != LEAF)
    internal_slots = subtree.slots(internal_nodes)
    while len(active_rows := active_rows[internal_slots[leaves[active_rows]] >= 0]):
        leaves[active_rows] = route_one_level(
            splits, internal_nodes, internal_slots[leaves[active_rows]], active_rows
        )
    while len(open_nodes):
        slots = subtree.slots(open_nodes).take(leaves)
        is_open = slots >= 0
        if np.count_nonzero(is_open) < _SWEEP_SHARE * len(row_idx):
            entries, retained_idx = entries.of_rows(is_open), np.flatnonzero(is_open)
            compacted = (
                array.take(retained_idx) for array in (row_idx, slots, labels, weights)
            )
            row_idx, slots, labels, weights = compacted
        histogram = build_class_histogram(
            entries, slots, subtree.candidates(open_nodes), labels, weights, shape
        )
        subtree.split(
            open_nodes,
            choose_splits(histogram, subtree.nodes["counts"][open_nodes], bins),
        )
        # Rows in finished leaves (slot -1) are assigned to the root, which is already split by then.
        leaves = route_one_level(subtree.splits(), open_nodes, slots, row_idx) * (
            slots >= 0
        )
        open_nodes = subtree.open_nodes()
