"""Dictionary-encoded feature columns: sorted distinct values plus a compact code per row.

A binary feature takes one byte per row, and finding a row's bin is a lookup rather than a search.
"""

from collections.abc import Iterable

import numpy as np

_NARROW_TYPES = ("uint8", "int16", "float32")


class EncodedFeatures:
    """Dictionary-encoded features. Row r of feature f decodes to `values[f][codes[f][r]]`."""

    def __init__(self, columns: Iterable[np.ndarray]):
        self.values, self.codes = zip(*map(_dictionary_encode, columns))

    def at(self, feature: int, rows: np.ndarray) -> np.ndarray:
        """Return the decoded values of `feature` for the given rows."""
        return self.values[feature].take(self.codes[feature].take(rows))

    def exceeds(self, feature: int, threshold: float, rows: np.ndarray) -> np.ndarray:
        """Evaluate `at(feature, rows) > threshold` without decoding the values."""
        start, end = np.searchsorted(
            self.values[feature], [threshold, np.inf], "right"
        ).tolist()
        codes = self.codes[feature].take(rows)
        return (start <= codes) & (codes < end)


def narrowed(column: np.ndarray) -> np.ndarray:
    """Return a copy of `column`, losslessly downcast to the smallest supported dtype."""
    with np.errstate(invalid="ignore", over="ignore"):
        for dtype in _NARROW_TYPES:
            if ((downcast := column.astype(dtype)) == column).all():
                return downcast
    return column.copy()


def _dictionary_encode(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if column.dtype == np.uint8:
        is_present = np.bincount(column) > 0
        values = np.flatnonzero(is_present)
        codes = (np.cumsum(is_present) - 1).take(column)
    else:
        values, codes = np.unique(column, return_inverse=True)
    return values.astype(np.float64), codes.astype(np.min_scalar_type(len(values)))
