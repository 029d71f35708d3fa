"""T-occurrence search in one shard of the inverted index (Li, Lu and Lu, ICDE 2008).

Given one posting list per query shingle, the search finds the documents that occur in at least T
lists. DivideSkip splits the lists into long and short ones, heap-merges the short lists while
skipping documents that cannot reach the threshold, and probes the long lists for the remaining
candidates by binary search.

Shingles from the same passage often have identical posting lists. These are deduplicated, so each
is stored and searched once, weighted by the number of query shingles that map to it.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

import numpy as np

from reelsift.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    lengths_to_offsets,
    find_sorted,
    mix_bits,
    ranges,
    offsets_to_row_indices,
    find_run_offsets,
)

# The paper's mu: the cost of a binary search probe relative to a merge step.
PROBE_COST = 0.001
# Candidates are probed in rounds that double in size, up to this many probes.
_PROBES_PER_ROUND = 2**17


class InvertedIndex:
    """Maps each shingle in a shard to a sorted posting list of document indices."""

    def __init__(self, shingle_sets: RaggedArray):
        self.sizes = np.diff(shingle_sets.bounds)
        order = np.argsort(shingle_sets.values, kind="stable")
        docs = offsets_to_row_indices(shingle_sets.bounds)[order]
        offsets = find_run_offsets(shingle_sets.values[order])
        self._shingles = shingle_sets.values[order[offsets[:-1]]]
        signatures = np.add.reduceat(
            mix_bits(docs.astype(np.uint64) + GOLDEN_RATIO_64), offsets[:-1]
        )
        _, unique_indices, self._list_of = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        self._lengths = np.diff(offsets)[unique_indices]
        postings = docs[ranges(offsets[unique_indices], self._lengths)]
        self._lists = RaggedArray(postings, lengths_to_offsets(self._lengths))
        # Sorted composite (list, document) keys let one binary search probe any number of lists.
        self._keys = (
            offsets_to_row_indices(self._lists.bounds) * len(self.sizes)
            + self._lists.values
        )

    def divide_skip(
        self, shingles: np.ndarray, min_overlaps: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (doc, overlap) for candidates whose overlap with `shingles` meets `min_overlaps`.

        Results are in document order. `candidate_mask` is updated in place, and the caller may
        clear its entries during iteration.
        """
        _, positions = find_sorted(self._shingles, shingles)
        candidate_mask &= min_overlaps <= len(positions)
        if not candidate_mask.any():
            return
        list_ids, weights = np.unique(self._list_of[positions], return_counts=True)
        longest_first = np.argsort(-self._lengths[list_ids], kind="stable")
        list_ids, weights = list_ids[longest_first], weights[longest_first]

        # Keep the long lists' total weight below the threshold, so every match is in a short list.
        threshold = int(min_overlaps[candidate_mask].min())
        weight_budget = threshold / (
            PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        num_long = np.searchsorted(
            np.cumsum(weights), min(weight_budget, threshold - 1), "right"
        )
        short_lists = [
            docs[candidate_mask[docs]].tolist()
            for docs in map(self._lists.row, list_ids[num_long:])
        ]
        merged = merge_skip(
            short_lists,
            weights[num_long:].tolist(),
            threshold - int(weights[:num_long].sum()),
        )

        round_size = 4
        while candidate_mask.any() and (candidates := list(islice(merged, round_size))):
            docs, counts = np.array(candidates).T
            is_present, _ = find_sorted(
                self._keys, list_ids[:num_long, None] * len(self.sizes) + docs
            )
            overlaps = counts + weights[:num_long] @ is_present
            matches = np.column_stack([docs, overlaps])[overlaps >= min_overlaps[docs]]
            yield from (
                (doc, overlap)
                for doc, overlap in matches.tolist()
                if candidate_mask[doc]
            )
            round_size = min(2 * round_size, _PROBES_PER_ROUND // (num_long + 1) + 1)


def merge_skip(
    posting_lists: list[list[int]], weights: list[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (doc, weight) in document order where the total list weight is at least `threshold`."""
    heap = [(docs[0], list_id) for list_id, docs in enumerate(posting_lists) if docs]
    heapq.heapify(heap)
    while heap:
        doc, weight, popped = heap[0][0], 0, []
        # Pop the lists at `doc`, then keep popping while the total weight stays below the threshold.
        while heap and (heap[0][0] == doc or weight + weights[heap[0][1]] < threshold):
            popped.append(heapq.heappop(heap)[1])
            weight += weights[popped[-1]]
        if weight >= threshold:
            yield doc, weight
            target = doc + 1
        elif heap:
            target = heap[0][0]
        else:
            return
        for list_id in popped:
            position = bisect_left(posting_lists[list_id], target)
            if position < len(posting_lists[list_id]):
                heapq.heappush(heap, (posting_lists[list_id][position], list_id))
