"""Vectorized block-max WAND (Ding and Suel, SIGIR 2011) over a single shard.

WAND tracks a threshold, the minimum score needed to enter the top k, and prunes in two ways:

- A document block is skipped if the sum of all posting lists' block maxima is below the threshold.
- Posting lists whose combined upper bounds are below the threshold cannot produce a pivot on their
  own. These tail lists are never scanned. A document from the remaining (lead) lists becomes a
  pivot if its partial score plus the tail's block maxima meets the threshold. Tail cursors advance
  only to pivots, using binary search.

Instead of advancing one cursor at a time, all cursors process a window of documents in a single
array operation. The threshold is raised between windows.
"""

from dataclasses import dataclass

import numpy as np

from reelsift.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from reelsift.llm.bm25.index import SHARD_DOCS, Shard

# Term scores are rounded up to fixed-point units, so sums are exact in any order. Document scores
# are therefore independent of sharding and pruning, and ties are unaffected by rounding error.
SCORE_SCALE = 2.0**32
BLOCK_DOCS = 32
FIRST_WINDOW_BLOCKS = 16
# Limit on the tail lists' combined upper bound, as a fraction of the threshold. Any value below 1
# gives exact results; larger values scan fewer lists but probe more pivots.
TAIL_SHARE = 0.3


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring parameters.

    The score for a term is idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length)).
    """

    k1: float = 1.2
    b: float = 0.75


class ShardSearcher:
    """Searches a shard using precomputed impacts (score / IDF) and block maxima for long lists."""

    def __init__(self, shard: Shard, scoring: Bm25, mean_length: float):
        self._shard = shard
        self._bounds = lengths_to_offsets(shard.list_lengths)
        length_norms = scoring.k1 * (
            1 - scoring.b + scoring.b * shard.doc_lengths / mean_length
        )
        self._impacts = shard.frequencies * (scoring.k1 + 1)
        self._impacts /= shard.frequencies + length_norms[shard.docs]
        # Sorted composite (term, document) keys let one binary search call advance many cursors.
        self._keys = offsets_to_row_indices(self._bounds) * SHARD_DOCS + shard.docs

        # A list with fewer postings than there are blocks is cheaper to scan than its block maxima.
        n_blocks = -(-len(shard.doc_ids) // BLOCK_DOCS)
        self._long_lists = np.flatnonzero(shard.list_lengths >= n_blocks)
        lengths = shard.list_lengths[self._long_lists]
        postings = ranges(self._bounds[self._long_lists], lengths)
        indices = (
            offsets_to_row_indices(lengths_to_offsets(lengths)) * n_blocks
            + shard.docs[postings] // BLOCK_DOCS
        )
        starts = find_run_offsets(indices)[:-1]
        self._block_max = np.zeros((len(lengths), n_blocks))
        self._block_max.flat[indices[starts]] = np.maximum.reduceat(
            self._impacts[postings], starts
        )
        start_keys = (
            self._long_lists[:, None] * SHARD_DOCS
            + np.arange(n_blocks + 1) * BLOCK_DOCS
        )
        self._block_starts = np.searchsorted(self._keys, start_keys)
        self.postings_read = 0

    def top_k(
        self, terms: np.ndarray, idf: np.ndarray, k: int, threshold: float = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and fixed-point scores of the top `k` documents that meet `threshold`.

        Ties are broken by ascending ID. Documents that match no query term are never returned.
        """
        is_match, lists = find_sorted(self._shard.terms, terms)
        longest_first = np.argsort(-self._shard.list_lengths[lists])
        lists = lists[longest_first]
        weights = idf[is_match][longest_first] * SCORE_SCALE

        docs = np.empty(0, dtype=np.intp)
        scores = np.empty(0)
        start_block = 0
        n_blocks = self._block_max.shape[1]
        window_size = n_blocks if threshold else FIRST_WINDOW_BLOCKS
        while start_block < n_blocks:
            window = slice(start_block, min(start_block + window_size, n_blocks))
            hit_docs, hit_scores = self._search_window(
                lists, weights, window, max(threshold, 1)
            )
            docs = np.append(docs, hit_docs)
            scores = np.append(scores, hit_scores)
            top_indices = np.argsort(-scores, kind="stable")[:k]
            docs = docs[top_indices]
            scores = scores[top_indices]
            if len(top_indices) == k:
                threshold = scores[-1]
            start_block = window.stop
            window_size = 4 * window_size
        return self._shard.doc_ids[docs], scores

    def _search_window(
        self, lists: np.ndarray, weights: np.ndarray, window: slice, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of documents in a block `window` that meet `threshold`."""
        _, rows = find_sorted(self._long_lists, lists)
        n_long = len(rows)
        maxima = np.ceil(self._block_max[rows, window] * weights[:n_long, None])
        scores = self._scan(
            self._cursors(lists[n_long:], window), weights[n_long:], window
        )
        is_candidate = maxima.sum(axis=0) + scores.max(axis=1) >= threshold

        n_tail = np.searchsorted(np.cumsum(maxima.max(axis=1)), TAIL_SHARE * threshold)
        bounds = window.start + np.flatnonzero(
            np.diff(is_candidate, prepend=False, append=False)
        )
        spans = self._block_starts[rows[n_tail:, None], bounds].reshape(-1, 2)
        scores += self._scan(
            spans, np.repeat(weights[n_tail:n_long], len(bounds) // 2), window
        )

        pivots = np.flatnonzero(
            scores + maxima[:n_tail].sum(axis=0)[:, None] >= threshold
        )
        docs = pivots + window.start * BLOCK_DOCS
        scores = scores.take(pivots) + self._probe(
            lists[:n_tail], weights[:n_tail], docs
        )
        return docs[scores >= threshold], scores[scores >= threshold]

    def _cursors(self, lists: np.ndarray, window: slice) -> np.ndarray:
        """Return the (start, end) offsets of each list's postings that fall within `window`."""
        if window.stop - window.start == self._block_max.shape[1]:
            return self._bounds[lists[:, None] + [0, 1]]
        doc_bounds = BLOCK_DOCS * np.array([window.start, window.stop])
        return np.searchsorted(self._keys, lists[:, None] * SHARD_DOCS + doc_bounds)

    def _scan(
        self, spans: np.ndarray, weights: np.ndarray, window: slice
    ) -> np.ndarray:
        """Sum per-document scores over (start, end) posting spans, returning one row per block."""
        lengths = spans[:, 1] - spans[:, 0]
        postings = ranges(spans[:, 0], lengths)
        self.postings_read += len(postings)
        term_scores = np.ceil(
            self._impacts.take(postings) * np.repeat(weights, lengths)
        )
        scores = np.bincount(
            self._shard.docs.take(postings), term_scores, window.stop * BLOCK_DOCS
        )
        return scores.astype(float, copy=False).reshape(-1, BLOCK_DOCS)[window]

    def _probe(
        self, lists: np.ndarray, weights: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Look up `docs` in the posting lists and sum the term scores for each document."""
        is_match, postings = find_sorted(self._keys, lists[:, None] * SHARD_DOCS + docs)
        self.postings_read += is_match.size
        impacts = np.zeros(is_match.shape)
        impacts[is_match] = self._impacts[postings]
        return np.ceil(impacts * weights[:, None]).sum(axis=0)
