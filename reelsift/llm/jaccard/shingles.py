"""Shingle sets and the minimum overlaps implied by a Jaccard threshold."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from reelsift.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    unique_counts_per_row,
    ranges,
)
from reelsift.llm.words import NON_SPACE, Words, window_hashes


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `words` consecutive words, or all words of a shorter text. Text is split on ASCII
    whitespace, and A-Z is lowercased. Shingles are stored as 64-bit hashes, and the threshold is
    applied as an exact fraction.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as (numerator, denominator)."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that sets of these sizes need to match any other set."""
        numerator, denominator = self.ratio()
        return -(-numerator * sizes // denominator)

    def required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap where overlap / (size + other size - overlap) >= threshold."""
        numerator, denominator = self.ratio()
        return -(-numerator * (size + other_sizes) // (numerator + denominator))

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingle hashes of each text, in ascending order."""
        words = Words.find(texts, NON_SPACE)
        word_counts = words.counts()
        # Zero-pad each text so windows never span two texts and a short text still fills a shingle.
        padded_offsets = lengths_to_offsets(word_counts + self.words - 1)
        word_hashes = np.zeros(padded_offsets[-1], dtype=np.uint64)
        word_hashes[ranges(padded_offsets[:-1], word_counts)] = words.hashes()
        (windows,) = window_hashes(word_hashes, [self.words])

        shingle_counts = np.maximum(word_counts - self.words + 1, word_counts > 0)
        shingles = windows[ranges(padded_offsets[:-1], shingle_counts)].view(np.int64)
        return unique_counts_per_row(
            RaggedArray(shingles, lengths_to_offsets(shingle_counts))
        )[0]
