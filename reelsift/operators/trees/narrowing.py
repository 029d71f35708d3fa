"""Exact split search for high-cardinality features, without counting every value in a large node.

A *range* is an interval of one feature within one node. Each pass bins every range into *cells* and
computes their class counts. These give exact scores for splits between cells and an upper bound for
splits within each cell. Only cells whose bound reaches the node's best score are refined, as in
CLOUDS (Alsabti, Ranka and Singh, 1998). In a range with few rows, each distinct value gets its own
cell, which ends the search.

Ranges are blocks of `slot`, `feature`, `low`, `high`, `rows` and `before` (the cumulative class
counts below the range).
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import numpy as np

from reelsift.operators.blocks import Block
from reelsift.operators.trees.columns import EncodedFeatures
from reelsift.operators.trees.gini import (
    changes,
    compute_split_threshold,
    compute_purity,
)

# Ranges with up to twice this many rows are searched exhaustively.
RUN_ROWS = 2**15
CELLS_PER_RANGE = 1024
# Computing a cell's tight bound enumerates every subset of the classes.
_MAX_CLASSES_OF_TIGHT_BOUND = 8


def build_initial_ranges(
    candidate_mask: np.ndarray, features: Sequence[int], counts: np.ndarray
) -> Block:
    """Build a range spanning all values for each node and each of its candidates in `features`."""
    feature_idx, slot = np.nonzero(candidate_mask[list(features)])
    float_max = np.full(len(slot), np.finfo(float).max)
    return {
        "slot": slot,
        "feature": np.array(features, np.int64)[feature_idx],
        "low": -float_max,
        "high": float_max,
        "rows": counts[slot].sum(axis=1),
        "before": np.zeros_like(counts[slot]),
    }


def count_cells(
    block: Block,
    slots: np.ndarray,
    weights: np.ndarray,
    ranges: Block,
    bin_edges: Mapping[int, np.ndarray] | None,
) -> Iterator[Block]:
    """Yield the row `count` and `low`/`high` values per range (`part`), `cell` and `label`.

    Cells are defined by the feature's `bin_edges` if provided, and are equal-width otherwise.
    """
    features = block["features"]
    num_classes = int(block["label"].max()) + 1
    for feature in np.unique(ranges["feature"]):
        row_idx, range_idx = _find_rows_in_ranges(features, feature, slots, ranges)
        if not len(row_idx):
            continue
        values = features.at(feature, row_idx)
        if bin_edges is None:
            cell = values + 0.0
            binned_idx = np.flatnonzero(ranges["rows"][range_idx] > 2 * RUN_ROWS)
            low = ranges["low"][range_idx[binned_idx]]
            high = ranges["high"][range_idx[binned_idx]]
            scale = np.maximum(-low, high)
            normalized = (values[binned_idx] / scale - low / scale) / (
                high / scale - low / scale
            )
            cell[binned_idx] = np.floor(normalized * CELLS_PER_RANGE)
        else:
            cell = np.searchsorted(bin_edges[feature], values).astype(float)
        is_cell_start = changes(range_idx, cell)
        offsets = np.append(np.flatnonzero(is_cell_start), len(row_idx))
        keys = (np.cumsum(is_cell_start) - 1) * num_classes + block["label"][row_idx]
        counts = np.bincount(keys, weights[row_idx]).astype(np.int64)
        cell_idx, label = np.divmod(
            nonzero_keys := np.flatnonzero(counts > 0), num_classes
        )
        first = offsets[cell_idx]
        last = offsets[cell_idx + 1] - 1
        cells = {
            "part": range_idx[first],
            "cell": cell[first],
            "label": label,
            "count": counts[nonzero_keys],
        }
        yield cells | {"low": values[first], "high": values[last]}


def _find_rows_in_ranges(
    features: EncodedFeatures, feature: int, slots: np.ndarray, ranges: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and range indices for rows in a range of `feature`, sorted by range and value."""
    range_idx = np.flatnonzero(ranges["feature"] == feature)
    values = features.values[feature]
    has_range = np.zeros(max(slots.max(), ranges["slot"].max()) + 2, bool)
    has_range[ranges["slot"][range_idx]] = True
    row_idx = np.flatnonzero(has_range.take(slots))
    row_bits = len(slots).bit_length()
    keys = slots[row_idx] * len(values) + features.codes[feature][row_idx]
    keys = np.sort((keys << row_bits) + row_idx)

    def find_offsets(endpoint: str, side: str) -> np.ndarray:
        codes = np.searchsorted(values, ranges[endpoint][range_idx], side)
        return np.searchsorted(
            keys, (ranges["slot"][range_idx] * len(values) + codes) << row_bits
        )

    starts = find_offsets("low", "left")
    sizes = find_offsets("high", "right") - starts
    key_idx = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
    return keys[key_idx] & (2**row_bits - 1), np.repeat(range_idx, sizes)


def search_cells(
    cells: Block, ranges: Block, node_counts: np.ndarray
) -> tuple[Block, Block]:
    """Return each node's best split between the sorted `cells`, and the ranges left to refine."""
    is_cell_start = changes(cells["part"], cells["cell"])
    cell_starts = np.flatnonzero(is_cell_start)
    range_idx = cells["part"][cell_starts]
    low = np.minimum.reduceat(cells["low"], cell_starts)
    high = np.maximum.reduceat(cells["high"], cell_starts)
    counts = np.zeros((len(cell_starts), node_counts.shape[1]), np.int64)
    counts[np.cumsum(is_cell_start) - 1, cells["label"]] = cells["count"]

    is_range_start = changes(range_idx)
    prefix_counts = np.cumsum(counts, axis=0) - counts
    prefix_counts -= prefix_counts[is_range_start][np.cumsum(is_range_start) - 1]
    slot = ranges["slot"][range_idx]
    feature = ranges["feature"][range_idx]
    left_counts = ranges["before"][range_idx]
    left_counts = left_counts + prefix_counts
    left_purity = compute_purity(left_counts.T.astype(float))
    right_counts = (node_counts[slot] - left_counts).T.astype(float)

    splits = {
        "slot": slot,
        "feature": feature,
        "threshold": compute_split_threshold(np.roll(high, 1), low),
    }
    splits |= {
        "left_counts": left_counts,
        "purity": left_purity + compute_purity(right_counts),
    }
    best_splits = select_best_splits(
        {name: column[~is_range_start] for name, column in splits.items()}
    )

    row_counts = counts.sum(axis=1)
    bound = _compute_purity_upper_bound(
        left_counts.T.astype(float), counts.T.astype(float), right_counts
    )
    candidate_idx = np.flatnonzero(
        (low < high) & _can_match_best_split(bound, slot, best_splits, len(node_counts))
    )

    # Merge nearby small cells into one range; each large cell gets its own range.
    run_ids = np.where(
        row_counts > RUN_ROWS, -1 - cell_starts, prefix_counts.sum(axis=1) // RUN_ROWS
    )
    is_run_start = changes(range_idx[candidate_idx], run_ids[candidate_idx])
    first = candidate_idx[is_run_start]
    last = candidate_idx[np.roll(is_run_start, -1)]
    return best_splits, {
        "slot": slot[first],
        "feature": feature[first],
        "low": low[first],
        "high": high[last],
        "rows": (left_counts[last] - left_counts[first]).sum(axis=1) + row_counts[last],
        "before": left_counts[first],
        "bound": np.maximum.reduceat(
            bound[candidate_idx], np.flatnonzero(is_run_start)
        ),
    }


def _compute_purity_upper_bound(
    before: np.ndarray, cell_counts: np.ndarray, right_counts: np.ndarray
) -> np.ndarray:
    """Bound the purity of any split within a cell. `right_counts` includes `cell_counts`."""
    if len(cell_counts) > _MAX_CLASSES_OF_TIGHT_BOUND:
        # Each row adds at most 1 to the purity of the side it is assigned to.
        return (
            compute_purity(before)
            + compute_purity(right_counts - cell_counts)
            + cell_counts.sum(axis=0)
        )
    # Purity is convex in the counts, so it is maximized when each class goes entirely to one side.
    bound = np.zeros(cell_counts.shape[1])
    for left_mask in product((0, 1), repeat=len(cell_counts)):
        moved_counts = cell_counts * np.array(left_mask)[:, None]
        np.maximum(
            bound,
            compute_purity(before + moved_counts)
            + compute_purity(right_counts - moved_counts),
            out=bound,
        )
    return bound


def select_best_splits(splits: Block) -> Block:
    """Select each node's purest split, breaking ties by lowest feature index, then threshold."""
    order = np.lexsort(
        (splits["threshold"], splits["feature"], -splits["purity"], splits["slot"])
    )
    best_idx = order[changes(splits["slot"][order])]
    return {name: column[best_idx] for name, column in splits.items()}


def prune_ranges(ranges: Block, best_splits: Block, num_slots: int) -> Block:
    """Return the ranges that could beat or tie their node's best split, sorted by slot and value."""
    retained_idx = np.flatnonzero(
        _can_match_best_split(ranges["bound"], ranges["slot"], best_splits, num_slots)
    )
    retained_idx = retained_idx[
        np.lexsort((ranges["low"][retained_idx], ranges["slot"][retained_idx]))
    ]
    return {name: column[retained_idx] for name, column in ranges.items()}


def _can_match_best_split(
    bound: np.ndarray, slot: np.ndarray, best_splits: Block, num_slots: int
) -> np.ndarray:
    best_purity = np.zeros(num_slots)
    best_purity[best_splits["slot"]] = best_splits["purity"]
    return bound >= best_purity[slot] * (1 - 1e-12)
