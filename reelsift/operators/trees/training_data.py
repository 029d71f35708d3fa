"""Prepare examples for tree training: cached blocks, and bins for splitting large nodes."""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, arrow_udf, col, lit, xxhash64

from reelsift.operators.blocks import (
    PACKED_SCHEMA,
    Block,
    Blocks,
    cached_blocks,
    concatenate,
    map_partitions,
    serialize_blocks,
    to_block,
    to_numpy,
)
from reelsift.operators.examples import Examples
from reelsift.operators.splits import Splits
from reelsift.operators.trees.columns import EncodedFeatures, narrowed
from reelsift.operators.trees.gini import Bins, changes
from reelsift.operators.trees.growth import TreeParams, hash_to_uniform
from reelsift.runtime import spread

# Features with more distinct values than this are high-cardinality: large nodes find splits on
# them by iteratively narrowing the search range.
MAX_BINS = 1024
# Maximum number of feature values held by a task that trains a subtree.
MAX_SUBTREE_VALUES = 8_000_000
_BLOCK_VALUES = 4_000_000
_SAMPLES_PER_BIN = 8
# Limits a row's weight to a few bits, since it is packed into one integer with the node and bin.
_MAX_COPIES_PER_ROW = 32
# CDF of Poisson(1), which models how often a row appears in a bootstrap sample of a large table.
_BOOTSTRAP_POISSON_CDF = np.cumsum(
    [math.exp(-1) / math.factorial(count) for count in range(14)]
)


class TrainingData(ExitStack):
    """A non-empty training set, prepared once and reused across fits. Use as a context manager.

    Each row in `blocks` has `features` (as `EncodedFeatures`) and a `label` (a class index).
    Duplicate examples share a row, but each keeps its own `row` index, `key_hash` and `trains_on`
    flags.
    """

    def __init__(self, examples: Examples, row_filters: Sequence[Column] = ()):
        super().__init__()
        self.examples = examples
        self.rows_per_task = max(MAX_SUBTREE_VALUES // len(examples.feature_names), 2)
        label = array_position(lit(examples.classes), col("label")) - 1
        columns = [
            label.cast("short").alias("label"),
            xxhash64("key").alias("key_hash"),
        ]
        if row_filters:
            columns.append(array(*row_filters).alias("trains_on"))
        self._rows = spread(examples.rows).select("features", *columns)
        self.blocks = self._pack(self._rows)

    @cached_property
    def cuts(self) -> tuple[Bins, dict[int, np.ndarray]]:
        """Initial split candidates for large nodes.

        These are a feature's distinct values, or its quantiles if it has high cardinality.
        """
        return _fit_bins(self.blocks, self.examples.size)

    def regroup(self, splits: Splits) -> None:
        """Repartition the rows so that each block spans few leaves of the first tree in `splits`.

        Per-block aggregation is ineffective once a block's rows span thousands of nodes. Rows in
        the same leaf are similar, so this also improves locality for the other trees.
        """

        @arrow_udf("bigint")
        def find_leaf(features: pa.Array) -> pa.Array:
            return pa.array(splits.descend(to_numpy(features), 0))

        leaf_df = self._rows.withColumn("leaf", find_leaf("features"))
        partitioned_df = leaf_df.repartitionByRange(
            self.blocks.partitions, "leaf", "key_hash"
        )
        self.close()
        self.blocks = self._pack(
            partitioned_df.sortWithinPartitions("leaf").drop("leaf")
        )

    def _pack(self, rows: DataFrame) -> Blocks:
        return self.enter_context(
            cached_blocks(map_partitions(rows, _pack_examples, PACKED_SCHEMA))
        )


def _pack_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack batches into blocks, downcasting each first so no full block is held as doubles."""
    pending, columns, value_count = [], [], 0
    for block in map(to_block, batches):
        value_count += block["features"].size
        columns.append(
            list(map(narrowed, np.ascontiguousarray(block.pop("features").T)))
        )
        pending.append({name: column.copy() for name, column in block.items()})
        if value_count >= _BLOCK_VALUES:
            yield serialize_blocks(
                [_merge_duplicate_examples(concatenate(pending), columns)]
            )
            pending, columns, value_count = [], [], 0
    if pending:
        yield serialize_blocks(
            [_merge_duplicate_examples(concatenate(pending), columns)]
        )


def _merge_duplicate_examples(
    block: Block, columns_by_batch: list[list[np.ndarray]]
) -> Block:
    """Merge duplicate examples into shared rows.

    A large group of duplicates cannot be split, so it stays in the top tree down to its leaf.
    """
    columns = list(map(np.concatenate, zip(*columns_by_batch)))
    fingerprint = sum(
        map(np.multiply, columns, hash_to_uniform(np.arange(len(columns))))
    )
    order = np.lexsort((block["label"], fingerprint))
    columns, labels = [column[order] for column in columns], block["label"][order]
    is_new_row = changes(labels, *columns)
    is_new_row[::_MAX_COPIES_PER_ROW] = True
    per_example = {name: block[name][order] for name in block.keys() - {"label"}}
    rows = {
        "features": EncodedFeatures(column[is_new_row] for column in columns),
        "label": labels[is_new_row],
    }
    return rows | per_example | {"row": np.cumsum(is_new_row, dtype=np.int32) - 1}


def compute_row_weights(block: Block, params: TreeParams, tree: int) -> np.ndarray:
    """Return the sample weight of each row in `block` for the given tree."""
    weights = np.ones(len(block["row"]), np.int8)
    if params.bootstrap[tree]:
        draws = hash_to_uniform(params.seed, tree, block["key_hash"])
        weights = (draws > _BOOTSTRAP_POISSON_CDF[:, None]).sum(axis=0, dtype=np.int8)
    if "trains_on" in block:
        weights *= block["trains_on"][:, tree]
    return np.bincount(block["row"], weights).astype(np.int16)


def _fit_bins(blocks: Blocks, rows: int) -> tuple[Bins, dict[int, np.ndarray]]:
    """Compute the feature bins, plus sampled quantiles for high-cardinality features.

    The quantiles only guide the split search and never affect its result.
    """
    sample_fraction = _SAMPLES_PER_BIN * MAX_BINS / rows

    def get_lowest_distinct(*arrays: np.ndarray) -> np.ndarray:
        return np.unique(np.concatenate(arrays))[: MAX_BINS + 1]

    def summarize(block: Block) -> tuple[list[np.ndarray], np.ndarray]:
        features = block["features"]
        sampled_rows = block["row"][
            hash_to_uniform(block["key_hash"]) < sample_fraction
        ]
        sample = [
            features.at(feature, sampled_rows)
            for feature in range(len(features.values))
        ]
        return list(map(get_lowest_distinct, features.values)), np.column_stack(sample)

    def merge(a: tuple, b: tuple) -> tuple[list[np.ndarray], np.ndarray]:
        return list(map(get_lowest_distinct, a[0], b[0])), np.concatenate([a[1], b[1]])

    values, sample = blocks.aggregate(summarize, merge)
    high_cardinality = [
        feature for feature, distinct in enumerate(values) if len(distinct) > MAX_BINS
    ]
    stride = max(round(len(sample) / MAX_BINS), 1)
    quantiles = {
        feature: np.unique(np.sort(sample[:, feature])[::stride])
        for feature in high_cardinality
    }
    for feature in high_cardinality:
        values[feature] = np.array([np.inf])
    return Bins.of(values), quantiles
