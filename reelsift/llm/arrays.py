"""NumPy helpers for ragged arrays: variable-length rows stored contiguously in one flat array."""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# Fibonacci hashing constant (2**64 / golden ratio): an odd multiplier that disperses nearby values.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """Flat values with row offsets, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array | pa.ChunkedArray) -> Self:
        """Create a ragged array from a numeric Arrow list array with no nulls."""
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        return cls(
            array.flatten().to_numpy(),
            lengths_to_offsets(array.value_lengths().to_numpy()),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return list_array(self.values, self.bounds)

    def row(self, index: int) -> np.ndarray:
        """Return a view of the row at `index`."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and row `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def unique_counts_per_row(rows: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the sorted distinct values of each row and their counts within that row."""
    values = rows.values.copy()
    for start, end in pairwise(rows.bounds.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, dtype=bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[rows.bounds] = True
    starts = np.flatnonzero(is_run_start)
    return RaggedArray(
        values[starts[:-1]], np.searchsorted(starts, rows.bounds)
    ), np.diff(starts)


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions in any [start, end) interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for `keys`, returning a match mask and the matched `sorted_values` indices."""
    if not len(sorted_values):
        return np.zeros(keys.shape, dtype=bool), np.empty(0, dtype=np.intp)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    is_match = sorted_values[indices] == keys
    return is_match, indices[is_match]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
