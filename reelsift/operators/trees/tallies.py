"""Partial aggregation of class counts, shuffled from counting tasks to split selection tasks.

Counts are blocks of `part`, `cell`, `label`, `count`, and the cell's `low` and `high` values.
There can be about one count per input row, so they are shuffled as serialized chunks, with a few
parts per `group`.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from reelsift.operators.blocks import (
    PACKED_SCHEMA,
    Block,
    concatenate,
    serialize_blocks,
    deserialize_blocks,
)
from reelsift.operators.trees.columns import narrowed
from reelsift.operators.trees.gini import changes

PARTIAL_COUNTS_SCHEMA = f"group int, {PACKED_SCHEMA}"
PARTS_PER_GROUP = 8
# A task aggregates its buffer each time this many new counts have been added.
_MAX_BUFFERED_COUNTS = 2**17
_TYPES = {
    "part": int,
    "cell": float,
    "label": int,
    "count": int,
    "low": float,
    "high": float,
}


def pack_partial_counts(counts: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's counts in a bounded buffer and serialize them by group."""
    for aggregated in _accumulate_counts(counts, keep=_MAX_BUFFERED_COUNTS):
        group_ids = aggregated["part"] // PARTS_PER_GROUP
        starts = np.flatnonzero(changes(group_ids))
        redundant_cols = [
            name
            for name in ("low", "high")
            if np.array_equal(aggregated[name], aggregated["cell"])
        ]
        columns = {
            name: narrowed(aggregated[name])
            for name in _TYPES
            if name not in redundant_cols
        }
        chunks = (
            {name: column[start:stop] for name, column in columns.items()}
            for start, stop in pairwise([*starts, len(group_ids)])
        )
        yield serialize_blocks(chunks, group=pa.array(group_ids[starts], pa.int32()))


def merge_partial_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Merge chunks sorted by group into per-group totals, ordered by descending part, then cell."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["group"].to_pylist(), deserialize_blocks([batch]))
    )
    for _, group in groupby(rows, key=itemgetter(0)):
        counts = (
            {
                name: chunk.get(name, chunk["cell"]).astype(dtype)
                for name, dtype in _TYPES.items()
            }
            for _, chunk in group
        )
        yield from _accumulate_counts(counts, keep=np.inf)


def _accumulate_counts(counts: Iterable[Block], keep: float) -> Iterator[Block]:
    """Aggregate counts incrementally, flushing whenever the result exceeds `keep` rows."""
    buffer, num_pending = [], 0
    for block in counts:
        if size := len(block["part"]):
            buffer.append(block)
            num_pending += size
        if num_pending >= _MAX_BUFFERED_COUNTS:
            buffer = [_aggregate_counts(concatenate(buffer))]
            num_pending = 0
            if len(buffer[0]["part"]) > keep:
                yield buffer.pop()
    if buffer:
        yield _aggregate_counts(concatenate(buffer))


def _aggregate_counts(counts: Block) -> Block:
    cells, cell_idx = np.unique(counts["cell"], return_inverse=True)
    keys = (cell_idx - counts["part"] * len(cells)) * (
        counts["label"].max() + 1
    ) + counts["label"]
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(changes(keys[order]))
    reducers = {"count": np.add, "low": np.minimum, "high": np.maximum}
    totals = {
        name: reducer.reduceat(counts[name][order], starts)
        for name, reducer in reducers.items()
    }
    return {
        name: counts[name][order[starts]] for name in ("part", "cell", "label")
    } | totals
