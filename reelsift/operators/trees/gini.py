"""Gini split search for one tree level: build class histograms, then select the best splits."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from reelsift.operators.blocks import Block, concatenate
from reelsift.operators.trees.columns import EncodedFeatures

# Keep chunks small enough for their cumulative sums to fit in the CPU cache.
_COUNTS_PER_STEP = 16_384
_OPEN_ROW_FRACTION_THRESHOLD = 0.7


@dataclass(frozen=True)
class Bins:
    """Feature values between which a tree may split, indexed consecutively across all features."""

    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: list[np.ndarray]) -> "Bins":
        """Create one bin per sorted, distinct value of each feature."""
        features = np.repeat(np.arange(len(values)), list(map(len, values)))
        return cls(features, np.concatenate(values))

    def first(self, feature: np.ndarray) -> np.ndarray:
        """Return the index of the lowest bin of each given feature."""
        return np.searchsorted(self.feature, feature)

    def entries(self, features: EncodedFeatures, by_row: bool) -> "Entries":
        """Build sparse entries, omitting each lowest bin. Use `by_row` for feature subsampling."""
        bounds = self.first(np.arange(len(features.values) + 1))
        entries = []
        for values, codes, start, stop in zip(
            features.values, features.codes, bounds, bounds[1:]
        ):
            lo, hi = np.searchsorted(
                values, [self.value[start], np.inf], "right"
            ).tolist()
            rows = np.flatnonzero((lo <= codes) & (codes < hi))
            bins = start + np.searchsorted(self.value[start : stop - 1], values)
            entries.append(
                (rows, bins.astype(np.min_scalar_type(stop)).take(codes.take(rows)))
            )
        return (
            EntriesByRow.of(entries, len(features.codes[0]))
            if by_row
            else EntriesByFeature(entries)
        )


@dataclass(frozen=True)
class EntriesByFeature:
    """Sparse (rows, bins) per feature. Omitting the lowest bin drops most binary feature values."""

    lists: list[tuple[np.ndarray, np.ndarray]]

    def tried(self, slots: np.ndarray, candidates: np.ndarray) -> Iterator[tuple]:
        """Yield (rows, bins) for each node's candidate features. May include rows with slot -1."""
        # Pack the candidate flags of eight features into one byte per row to stay in the CPU cache.
        slot_masks = np.packbits(
            np.pad(candidates, ((0, 0), (0, 1))), axis=0, bitorder="little"
        )
        # If most entries are needed, it is cheaper to sort the rest to the front and drop them.
        skip_filter = candidates.all() and np.count_nonzero(
            slots >= 0
        ) >= _OPEN_ROW_FRACTION_THRESHOLD * len(slots)
        row_masks = [] if skip_filter else [mask.take(slots) for mask in slot_masks]
        for feature in np.flatnonzero(candidates.any(axis=1)).tolist():
            rows, bins = self.lists[feature]
            if not skip_filter:
                candidate_bits = row_masks[feature // 8].take(rows) & (1 << feature % 8)
                selected = np.flatnonzero(candidate_bits > 0)
                rows = rows.take(selected)
                bins = bins.take(selected)
            yield rows, bins

    def of_rows(self, row_mask: np.ndarray) -> "EntriesByFeature":
        """Return the entries selected by `row_mask`, with rows reindexed from 0."""
        new_index = np.cumsum(row_mask) - 1
        selected = (np.flatnonzero(row_mask.take(rows)) for rows, _ in self.lists)
        return EntriesByFeature(
            [
                (new_index[rows[idx]], bins[idx])
                for (rows, bins), idx in zip(self.lists, selected)
            ]
        )


@dataclass(frozen=True)
class EntriesByRow:
    """Per-row bitmasks of entries, so a node that subsamples features reads only those features."""

    # Indexed by [64-feature word, row].
    marks: np.ndarray
    # Indexed by [feature, original row position]. Filtering rows does not change these positions.
    bins: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, entries: list[tuple[np.ndarray, np.ndarray]], num_rows: int
    ) -> "EntriesByRow":
        """Build the bitmasks and bin matrix from per-feature (rows, bins) pairs."""
        bitmasks = np.zeros((math.ceil(len(entries) / 64), num_rows), np.uint64)
        bin_matrix = np.zeros((len(entries), num_rows), entries[-1][1].dtype)
        for feature, (rows, bins) in enumerate(entries):
            bitmasks[feature // 64][rows] |= np.uint64(1 << feature % 64)
            bin_matrix[feature][rows] = bins
        return cls(bitmasks, bin_matrix, np.arange(num_rows))

    def tried(self, slots: np.ndarray, candidates: np.ndarray) -> Iterator[tuple]:
        """Yield (rows, bins) for each node's candidate features."""
        is_candidate = np.zeros((candidates.shape[1] + 1, 64 * len(self.marks)), bool)
        is_candidate[:-1, : len(candidates)] = candidates.T
        candidate_words = (
            np.packbits(is_candidate, axis=1, bitorder="little").view("<u8").T
        )
        for word_idx, (row_masks, slot_masks) in enumerate(
            zip(self.marks, candidate_words)
        ):
            bits = row_masks & slot_masks.take(slots)
            bins = self.bins[64 * word_idx :]
            rows = active = np.flatnonzero(bits != 0)
            while len(rows):
                bits = bits.take(active)
                remaining_bits = bits & (bits - 1)
                flat_idx = np.bitwise_count(bits - remaining_bits - 1) * np.int64(
                    bins.shape[1]
                )
                flat_idx += self.places.take(rows)
                yield rows, bins.take(flat_idx)
                active = np.flatnonzero(remaining_bits != 0)
                rows, bits = rows.take(active), remaining_bits

    def of_rows(self, row_mask: np.ndarray) -> "EntriesByRow":
        """Return the entries selected by `row_mask`, with rows reindexed from 0."""
        return EntriesByRow(
            self.marks.compress(row_mask, axis=1), self.bins, self.places[row_mask]
        )


Entries = EntriesByFeature | EntriesByRow


def build_class_histogram(
    entries: Entries,
    slots: np.ndarray,
    candidates: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    shape: tuple[int, int],
) -> Block:
    """Compute the weighted row `count` per `slot`, `bin` and `label`, sorted by those keys.

    A row's slot is its node's index among the open nodes, or -1. `candidates[feature, slot]` marks
    each node's candidate features, and `shape` is (number of bins, number of classes).
    """
    weight_bits = int(weights.max()).bit_length()
    bin_bits, label_bits = (size.bit_length() for size in shape)
    # Bit-pack each composite key into one integer, since plain integers sort fastest by far.
    if candidates.shape[1].bit_length() + bin_bits + label_bits + weight_bits > 63:
        raise OverflowError(
            "Too many nodes, values and classes at once; lower the tree's depth."
        )
    row_keys = (((slots << (bin_bits + label_bits)) + labels) << weight_bits) + weights
    keys, bin_shift = [], label_bits + weight_bits
    for rows, bins in entries.tried(slots, candidates):
        keys.append(np.left_shift(bins, bin_shift, dtype=np.int64))
        keys[-1] += row_keys.take(rows)
    keys = np.concatenate([np.empty(0, np.int64), *keys])
    keys.sort()
    keys = keys[np.searchsorted(keys, 0) :]

    counts = keys & (2**weight_bits - 1)
    keys >>= weight_bits
    run_starts = np.flatnonzero(changes(keys))
    unique_keys = keys[run_starts]
    counts = np.add.reduceat(counts, run_starts)
    return {
        "slot": unique_keys >> (bin_bits + label_bits),
        "bin": (unique_keys >> label_bits) & (2**bin_bits - 1),
        "label": unique_keys & (2**label_bits - 1),
        "count": counts,
    }


def choose_splits(histogram: Block, node_counts: np.ndarray, bins: Bins) -> Block:
    """Return the split with the largest Gini gain for each splittable slot of a sorted histogram.

    Ties go to the lowest feature index, then the lowest threshold (the midpoint of two values).
    """
    slots, splits = histogram["slot"], []
    if len(slots) <= _COUNTS_PER_STEP:
        return _choose_splits(histogram, node_counts, bins)
    for start, end in pairwise(
        [*np.unique(slots[::_COUNTS_PER_STEP]), len(node_counts)]
    ):
        span = slice(*np.searchsorted(slots, [start, end]))
        chunk = {name: histogram[name][span] for name in ("bin", "label", "count")}
        best = _choose_splits(
            chunk | {"slot": slots[span] - start}, node_counts[start:end], bins
        )
        splits.append(best | {"slot": best["slot"] + start})
    return concatenate(splits)


def _choose_splits(histogram: Block, node_counts: np.ndarray, bins: Bins) -> Block:
    is_new_bin = changes(histogram["slot"], histogram["bin"])
    slot = histogram["slot"][is_new_bin]
    bin_idx = histogram["bin"][is_new_bin]
    cum_counts = np.zeros((node_counts.shape[1], len(slot) + 1))
    cum_counts[histogram["label"], np.cumsum(is_new_bin)] = histogram["count"]
    np.cumsum(cum_counts, axis=1, out=cum_counts)

    # Splitting just below a bin sends it and all higher bins of that node and feature to the right.
    feature = bins.feature[bin_idx]
    is_run_start = changes(slot, feature)
    run_ends = np.append(np.flatnonzero(is_run_start)[1:], len(slot))
    right_counts = (
        cum_counts.take(run_ends[np.cumsum(is_run_start) - 1], axis=1)
        - cum_counts[:, :-1]
    )
    left_counts = (
        node_counts.T.astype(np.float64, order="C").take(slot, axis=1) - right_counts
    )
    left_sizes = left_counts.sum(axis=0)
    purity = compute_purity(left_counts) + compute_purity(right_counts)
    purity[left_sizes == 0] = 0

    best_purity = np.zeros(len(node_counts))
    np.maximum.at(best_purity, slot, purity)
    best = np.flatnonzero((purity == best_purity[slot]) & (left_sizes > 0))
    best = best[changes(slot[best])]
    lower = bins.value[
        np.where(is_run_start[best], bins.first(feature[best]), bin_idx[best - 1])
    ]
    return {
        "slot": slot[best],
        "feature": feature[best],
        "threshold": compute_split_threshold(lower, bins.value[bin_idx[best]]),
        "left_counts": left_counts[:, best].T.astype(np.int64),
        "purity": purity[best],
    }


def compute_purity(counts: np.ndarray) -> np.ndarray:
    """Return row count * (1 - Gini impurity) for class counts indexed by [class, group]."""
    return np.einsum("ij,ij->j", counts, counts) / np.maximum(counts.sum(axis=0), 1)


def compute_split_threshold(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint of two values, or `lower` if no representable float lies between them."""
    midpoint = lower / 2 + upper / 2
    return np.where(midpoint < upper, midpoint, lower)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row where a column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed
