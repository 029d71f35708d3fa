"""Fitted trees stored as a node table, with queries for prediction and evaluation."""

from collections.abc import Iterator, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from reelsift.functions.columns import named
from reelsift.operators.blocks import map_partitions, to_numpy
from reelsift.operators.joins import sharded_cogroup
from reelsift.operators.splits import LEAF, Splits
from reelsift.operators.trees.growth import TreeSpec, get_left_child_ids
from reelsift.runtime import (
    TooManyValuesError,
    create_local_table,
    materialize,
    small_batches,
)
from reelsift.sources.files import is_complete, write_table

# The root is node 1. Rows with `feature` <= `threshold` go to the left child (2i for node i, see
# `get_left_child_ids`), and the rest to the next ID. `subtree` is the root of the single-task
# subtree containing the node, or TOP_TREE_ID. `decrease` is the row-weighted Gini impurity decrease.
NODE_SCHEMA = (
    "tree int, node_id bigint, depth int, subtree bigint, feature int, threshold double, "
    "class_counts array<bigint>, rows bigint, parent_rows bigint, decrease double"
)
TOP_TREE_ID = 0
# Models with up to this many nodes are broadcast. Larger ones are cogrouped with the input rows.
MAX_BROADCAST_NODES = 1_000_000
# Top tree splits are sent to every task, at 32 bytes per node. This limit supports one tree trained
# on about 10^12 rows.
MAX_TOP_TREE_NODES = 16_000_000
ROWS_PER_GROUP = 100_000
_VISITS_SCHEMA = "tree int, node_id bigint, label bigint, hits bigint"
_METADATA_SCHEMA = "feature_names array<string>, classes array<bigint>"


def sum_impurity_decrease(nodes: DataFrame) -> DataFrame:
    """Sum `decrease` by `tree` and `feature`."""
    # Decimal sums are independent of row order, which keeps feature rankings deterministic.
    decimal_decrease = col("decrease").cast("decimal(28,12)")
    return (
        nodes.where("decrease > 0")
        .groupBy("tree", "feature")
        .agg(F.sum(decimal_decrease).cast("double"))
    )


def compute_mean_importances(
    decreases: Sequence[Sequence], feature_names: Sequence[str]
) -> dict[str, float]:
    """Normalize (tree, feature, decrease) records per tree and average over trees with splits."""
    gains = np.zeros(
        (max((tree for tree, _, _ in decreases), default=0) + 1, len(feature_names))
    )
    for tree, feature, decrease in decreases:
        gains[tree, feature] = decrease
    gains = gains[gains.any(axis=1)]
    importances = (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
        len(gains), 1
    )
    return dict(zip(feature_names, importances.tolist()))


@dataclass(frozen=True)
class Trees:
    """Fitted trees. `class_counts` is ordered by `classes`; `feature` indexes `feature_names`."""

    nodes: DataFrame
    feature_names: Sequence[str]
    classes: Sequence[int]

    def save(self, path: str) -> None:
        """Write the node table and its metadata (feature names and classes) to `path`."""
        write_table(self.nodes, f"{path}/nodes")
        metadata = [(list(self.feature_names), list(self.classes))]
        write_table(
            create_local_table(self.nodes.sparkSession, metadata, _METADATA_SCHEMA),
            f"{path}/legend",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Trees | None":
        """Load the model from `path`, or return None if it is missing or incomplete."""
        if not is_complete(spark, f"{path}/legend"):
            return None
        metadata = spark.read.schema(_METADATA_SCHEMA).parquet(f"{path}/legend").first()
        return cls(spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes"), *metadata)

    def prediction(self) -> Column:
        """Return each node's majority class, breaking ties by the smallest class."""
        position = array_position("class_counts", array_max("class_counts"))
        return lit(list(self.classes)).cast("array<bigint>")[position - 1]

    def pruned(self, tree: int, spec: TreeSpec) -> "Trees":
        """Return the given tree as tree 0, pruned as if it had been trained with `spec`."""
        is_leaf = _is_leaf_after_pruning(*_limits(spec))
        retained_df = self.nodes.where(
            (col("tree") == tree) & _survives_pruning(*_limits(spec))
        )
        updates = {name: when(~is_leaf, col(name)) for name in ("feature", "threshold")}
        updates |= {
            "tree": lit(0),
            "decrease": when(is_leaf, 0.0).otherwise(col("decrease")),
        }
        return replace(self, nodes=retained_df.withColumns(updates))

    def with_leaves(self, rows: DataFrame) -> DataFrame:
        """Add the `node_id` of the leaf that each row's `features` reach in its `tree`."""
        return self._with_outcomes(rows).select(
            *map(named, rows.columns), "_leaf.node_id"
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add each row's leaf `node_id`, `prediction` and predicted class `probability`."""
        passthrough_cols = [named(name) for name in rows.columns if name != "tree"]
        prediction_cols = ["_leaf.prediction", "_leaf.probability"]
        return self._with_outcomes(rows).select(
            "tree", "_leaf.node_id", *passthrough_cols, *prediction_cols
        )

    def importances(self) -> dict[str, float]:
        """Return normalized Gini feature importances, averaged over trees with splits."""
        return compute_mean_importances(
            sum_impurity_decrease(self.nodes).collect(), self.feature_names
        )

    def accuracy_when_pruned(
        self, rows: DataFrame, specs: Sequence[TreeSpec]
    ) -> DataFrame:
        """Compute post-pruning `accuracy` on `rows` per `tree`, `max_depth` and `min_split`.

        Training is greedy, so stricter limits yield a truncation of the same tree. Each row is
        routed once and counted at every node on its path; each spec then sums over its own leaves.
        """
        visits_df = self._visits(rows).groupBy("tree", "node_id", "label").sum("hits")
        with small_batches(rows.sparkSession):
            visits_df = materialize(visits_df.withColumnRenamed("sum(hits)", "hits"))
        totals_df = (
            visits_df.where("node_id = 1")
            .groupBy("tree")
            .agg(F.sum("hits").alias("scored"))
        )
        param_grid = array(*[struct(*_limits(spec)) for spec in specs])
        limit_cols = col("max_depth"), col("min_split")
        return (
            self.nodes.withColumn("label", self.prediction())
            .join(visits_df, ["tree", "node_id", "label"], "left")
            .select("*", inline(param_grid))
            .where(_survives_pruning(*limit_cols) & _is_leaf_after_pruning(*limit_cols))
            .groupBy("tree", *limit_cols)
            .agg(F.sum(coalesce("hits", lit(0))).alias("hits"))
            .join(totals_df, "tree")
            .select(
                "tree", *limit_cols, (col("hits") / col("scored")).alias("accuracy")
            )
        )

    def _with_outcomes(self, rows: DataFrame) -> DataFrame:
        """Add the `_leaf` struct, which includes the prediction to avoid a subsequent join."""
        is_leaf = isnull("feature")
        probability = try_divide(array_max("class_counts"), "rows")
        router, subtrees_df = self._routes(
            when(is_leaf, self.prediction()).alias("prediction"),
            when(is_leaf, probability).alias("probability"),
        )
        if subtrees_df is None:
            return rows.withColumn("_leaf", router.outcome())

        def route_to_leaves(group: pa.Table, subtree: pa.Table) -> pa.Table:
            leaves = _Router(subtree).leaves(
                group["features"], group["tree"], group["subtree"]
            )
            return group.append_column("_leaf", leaves)

        routed_df = rows.withColumn("subtree", router.column())
        join_keys = ["tree", "subtree"]
        schema = StructType(list(rows.schema)).add(
            "_leaf", from_arrow_type(router.outcomes.type)
        )
        return sharded_cogroup(
            routed_df,
            subtrees_df,
            join_keys,
            "key",
            ROWS_PER_GROUP,
            route_to_leaves,
            schema,
        )

    def _routes(self, *output_cols: Column) -> tuple["_Router", DataFrame | None]:
        """Return the router sent to every task and, if it covers only the top tree, the subtrees.

        In that case, each leaf of the top tree is treated as its own subtree.
        """
        nodes_df = self.nodes.select(
            "tree", "node_id", "subtree", "feature", "threshold", *output_cols
        )
        if nodes_df.count() <= MAX_BROADCAST_NODES:
            return _Router(nodes_df.toArrow()), None
        top_tree_df = nodes_df.where(col("subtree").isin(TOP_TREE_ID, col("node_id")))
        if top_tree_df.count() > MAX_TOP_TREE_NODES:
            raise TooManyValuesError(
                "These trees have too many large nodes to be applied at once."
            )
        in_top_tree = col("subtree") == TOP_TREE_ID
        root_id = when(in_top_tree, col("node_id")).otherwise(col("subtree"))
        subtrees_df = nodes_df.where(~in_top_tree | isnull("feature")).withColumn(
            "subtree", root_id
        )
        return _Router(top_tree_df.toArrow()), subtrees_df

    def _visits(self, rows: DataFrame) -> DataFrame:
        """Return partial counts of the rows passing through each node, by `label`."""
        router, subtrees_df = self._routes()
        rows = rows.select("key", "features", "tree", "label")

        def count_visits_from_roots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from router.visits(batch).to_batches()

        def count_subtree_visits(group: pa.Table, subtree: pa.Table) -> pa.Table:
            visits = _Router(subtree).visits(group, group["subtree"])
            return visits.filter(pc.field("node_id") != group["subtree"][0])

        visits_df = map_partitions(
            rows.drop("key"), count_visits_from_roots, _VISITS_SCHEMA
        )
        if subtrees_df is None:
            return visits_df
        routed_df = rows.withColumn("subtree", router.column())
        join_keys = ["tree", "subtree"]
        subtree_visits_df = sharded_cogroup(
            routed_df,
            subtrees_df,
            join_keys,
            "key",
            ROWS_PER_GROUP,
            count_subtree_visits,
            visits_df.schema,
        )
        return visits_df.union(subtree_visits_df)


def _limits(spec: TreeSpec) -> tuple[Column, Column]:
    max_depth = lit(spec.max_depth).cast("int")
    return max_depth.alias("max_depth"), lit(spec.min_split).alias("min_split")


def _survives_pruning(max_depth: Column, min_split: Column) -> Column:
    """Return whether a node is retained after pruning to these limits."""
    within_max_depth = max_depth.isNull() | (col("depth") <= max_depth)
    return (col("depth") == 0) | (within_max_depth & (col("parent_rows") >= min_split))


def _is_leaf_after_pruning(max_depth: Column, min_split: Column) -> Column:
    """Return whether a retained node is a leaf after pruning to these limits."""
    at_max_depth = col("depth").eqNullSafe(max_depth)
    return col("feature").isNull() | at_max_depth | (col("rows") < min_split)


class _Router:
    """Routes rows through a bounded, in-memory set of nodes within a task."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by([("tree", "ascending"), ("node_id", "ascending")])
        self.trees = to_numpy(nodes["tree"])
        self.node_ids = to_numpy(nodes["node_id"])
        outputs = nodes.drop_columns(["tree", "subtree", "feature", "threshold"])
        columns = [column.combine_chunks() for column in outputs.columns]
        self.outcomes = pa.StructArray.from_arrays(columns, outputs.column_names)
        child_ids = get_left_child_ids(self.node_ids)
        left = self._places(self.trees, child_ids)
        # Routing stops at any node whose children are not in this set.
        has_children = self.node_ids[left] == child_ids
        feature = np.where(
            has_children, to_numpy(nodes["feature"].fill_null(LEAF)), LEAF
        )
        self.splits = Splits(feature, to_numpy(nodes["threshold"].fill_null(0.0)), left)

    @cached_property
    def _parents(self) -> np.ndarray:
        return self.splits.parents()

    def _places(self, tree_ids: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Look up node indices. A missing node maps to another node in the same tree."""
        node_idx = np.empty(len(tree_ids), np.int64)
        for tree in np.unique(tree_ids):
            start, end = np.searchsorted(self.trees, [tree, tree + 1])
            in_tree = tree_ids == tree
            node_idx[in_tree] = start + np.searchsorted(
                self.node_ids[start : end - 1], node_ids[in_tree]
            )
        return node_idx

    def _descend(
        self, features: pa.Array, tree: pa.Array, start: pa.Array | None
    ) -> np.ndarray:
        start_ids = np.ones(len(tree), np.int64) if start is None else to_numpy(start)
        return self.splits.descend(
            to_numpy(features), self._places(to_numpy(tree), start_ids)
        )

    def leaves(
        self, features: pa.Array, tree: pa.Array, start: pa.Array | None = None
    ) -> pa.Array:
        """Return the `outcomes` of each row's terminal node, or null if its tree is unknown."""
        if not len(self.trees):
            return pa.nulls(len(tree), self.outcomes.type)
        node_idx = self._descend(features, tree, start)
        return self.outcomes.take(
            pa.array(node_idx, mask=self.trees[node_idx] != to_numpy(tree))
        )

    def column(self) -> Column:
        return self.outcome()["node_id"]

    def outcome(self) -> Column:
        """Apply `leaves` as an Arrow UDF. Only features used in splits are sent to Python."""
        router, features = self.on_tested_features()

        @arrow_udf(from_arrow_type(self.outcomes.type))
        def find_leaves(features: pa.Array, tree: pa.Array) -> pa.Array:
            return router.leaves(features, tree)

        return find_leaves(features, "tree")

    def on_tested_features(self) -> tuple["_Router", Column]:
        """Return an equivalent router over a projected feature array, along with that array."""
        is_internal = self.splits.feature != LEAF
        used_features = np.union1d(self.splits.feature[is_internal], [0])
        if 2 * len(used_features) > used_features[-1] + 2:
            return self, col("features")
        router = copy(self)
        remapped_features = np.searchsorted(used_features, self.splits.feature)
        router.splits = replace(
            self.splits, feature=np.where(is_internal, remapped_features, LEAF)
        )
        return router, array(
            *[col("features")[feature] for feature in used_features.tolist()]
        )

    def visits(
        self, rows: pa.Table | pa.RecordBatch, start: pa.Array | None = None
    ) -> pa.Table:
        """Count the rows passing through each node, by label."""
        labels, label_idx = np.unique(to_numpy(rows["label"]), return_inverse=True)
        parents = self._parents
        empty = np.empty(0, np.int64)
        partial_counts, keys = [(empty, empty)], empty
        if len(parents):
            keys = (
                self._descend(rows["features"], rows["tree"], start) * len(labels)
                + label_idx
            )
        # Aggregate counts bottom-up to avoid holding each row's full path in memory.
        counts = np.ones(len(keys), np.int64)
        while len(keys):
            keys, counts = _sum_by_key(keys, counts)
            partial_counts.append((keys, counts))
            node_idx, label_idx = np.divmod(keys, len(labels))
            has_parent = parents[node_idx] >= 0
            keys = (parents[node_idx] * len(labels) + label_idx)[has_parent]
            counts = counts[has_parent]
        keys, counts = _sum_by_key(*map(np.concatenate, zip(*partial_counts)))
        node_idx, label_idx = np.divmod(keys, len(labels))
        columns = [
            self.trees[node_idx],
            self.node_ids[node_idx],
            labels[label_idx],
            counts,
        ]
        return pa.table(columns, ["tree", "node_id", "label", "hits"])


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, key_idx = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(key_idx, counts).astype(np.int64)
