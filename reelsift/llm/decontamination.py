"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are hashed into a set that is broadcast. Tasks slide a window
over each document, look up its hash, and verify every candidate word by word against the benchmark,
so hash collisions never cause false positives. The documents are not shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Matching is
therefore insensitive to changes in ASCII case, punctuation and line breaks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    arrow_udf,
    col,
    concat_ws,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelsift.functions.columns import named
from reelsift.llm.arrays import (
    RaggedArray,
    interval_mask,
    list_array,
    ranges,
    offsets_to_row_indices,
)
from reelsift.llm.batches import (
    apply_text_udf,
    iter_slices,
    sanitize_text,
    temp_column_name,
)
from reelsift.llm.words import (
    ALPHANUMERIC,
    Words,
    bytes_to_string_array,
    utf8_bytes,
    window_hashes,
)
from reelsift.runtime import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD = 0.05
# This much benchmark text produces a broadcast of about 150 MB.
CHUNK_BYTES = 16 * 2**20

_HITS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "hit_words": pa.list_(pa.int32()),
        "item_ids": pa.list_(pa.string()),
    }
)


class WindowSet(NamedTuple):
    """An index of the distinct windows of one length, sorted by hash."""

    length: int
    occupied: (
        np.ndarray
    )  # Prefilter on the low hash bits; most misses skip the binary search
    hashes: np.ndarray
    first_words: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def build(
        cls,
        length: int,
        hashes: np.ndarray,
        first_words: np.ndarray,
        items: np.ndarray,
        tokens: pa.Array,
    ) -> Self:
        """Build the index by deduplicating windows, given each one's hash, start index and item."""
        order = np.argsort(hashes)
        hashes = hashes[order]
        first_words = first_words[order]
        candidates = np.flatnonzero(hashes[1:] == hashes[:-1])
        is_duplicate = _windows_equal(
            tokens, first_words[candidates], tokens, first_words[candidates + 1], length
        )
        bounds = np.delete(np.arange(len(hashes) + 1), candidates[is_duplicate] + 1)
        occupied = np.zeros(8 << len(hashes).bit_length(), dtype=bool)
        occupied[hashes & np.uint64(len(occupied) - 1)] = True
        group_starts = bounds[:-1]
        return cls(
            length,
            occupied,
            hashes[group_starts],
            first_words[group_starts],
            bounds,
            items[order],
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of positions in `hashes` and the windows with a matching hash."""
        slots = hashes.view(np.int64) & (len(self.occupied) - 1)
        positions = np.flatnonzero(self.occupied[slots])
        match_starts = np.searchsorted(self.hashes, hashes[positions], "left")
        match_counts = (
            np.searchsorted(self.hashes, hashes[positions], "right") - match_starts
        )
        return np.repeat(positions, match_counts), ranges(match_starts, match_counts)

    def items_by_text(self, texts: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Expand (text, window) pairs into a (text, item) row per item containing the window."""
        texts, windows = np.unique(np.column_stack([texts, windows]), axis=0).T
        item_counts = self.item_bounds[windows + 1] - self.item_bounds[windows]
        items = self.items[ranges(self.item_bounds[windows], item_counts)]
        return np.column_stack([np.repeat(texts, item_counts), items])


def _windows_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    all_equal = np.ones(len(left_starts), dtype=bool)
    for offset in range(length):
        equal = pc.equal(
            left.take(left_starts + offset), right.take(right_starts + offset)
        )
        all_equal &= equal.to_numpy(zero_copy_only=False)
    return all_equal


def _build_window_sets(words: Words, window: int) -> Iterator[WindowSet]:
    """Yield one `WindowSet` per distinct window length among the benchmark items."""
    word_counts = words.counts()
    tokens = words.spellings()
    item_lengths = np.minimum(word_counts, window)
    lengths = np.unique(item_lengths[word_counts > 0]).tolist()
    for length, hashes in zip(lengths, window_hashes(words.hashes(), lengths)):
        items = np.flatnonzero(item_lengths == length)
        window_counts = word_counts[items] - length + 1
        starts = ranges(words.bounds[items], window_counts).astype(np.int32)
        item_indices = np.repeat(items.astype(np.int32), window_counts)
        yield WindowSet.build(length, hashes[starts], starts, item_indices, tokens)


def _scan(
    texts: pa.Array, window_sets: list[WindowSet], item_tokens: pa.Array, ids: pa.Array
) -> tuple:
    """Return each text's word count, matched word indices and matched benchmark item ids."""
    words = Words.find(texts, ALPHANUMERIC)
    word_to_row = offsets_to_row_indices(words.bounds)
    doc_tokens = words.spellings()
    is_hit = np.zeros(len(word_to_row), dtype=bool)
    item_matches = [np.empty((0, 2), dtype=np.int64)]
    for window_set, hashes in zip(
        window_sets, window_hashes(words.hashes(), [ws.length for ws in window_sets])
    ):
        starts, window_ids = window_set.look_up(hashes)
        in_bounds = starts + window_set.length <= words.bounds[word_to_row[starts] + 1]
        starts = starts[in_bounds]
        window_ids = window_ids[in_bounds]
        item_starts = window_set.first_words[window_ids]
        verified = _windows_equal(
            doc_tokens, starts, item_tokens, item_starts, window_set.length
        )
        starts = starts[verified]
        window_ids = window_ids[verified]
        is_hit |= interval_mask(len(is_hit), starts, starts + window_set.length)
        item_matches.append(window_set.items_by_text(word_to_row[starts], window_ids))

    hits = np.flatnonzero(is_hit)
    hit_words = RaggedArray(
        hits - words.bounds[word_to_row[hits]], np.searchsorted(hits, words.bounds)
    )
    row_indices, item_indices = np.unique(np.concatenate(item_matches), axis=0).T
    item_ids = list_array(
        ids.take(item_indices), np.searchsorted(row_indices, np.arange(len(texts) + 1))
    )
    return words.counts(), hit_words.to_arrow(), item_ids


def _remove_matched_spans(texts: pa.Array, hit_words: RaggedArray) -> pa.Array:
    """Remove each run of consecutive matched words, including the separators between them."""
    words = Words.find(texts, ALPHANUMERIC)
    row_indices = offsets_to_row_indices(hit_words.bounds)
    hits = words.bounds[row_indices] + hit_words.values
    starts = words.starts[hits]
    ends = words.ends[hits]
    adjacent = np.flatnonzero((np.diff(hits) == 1) & (np.diff(row_indices) == 0))
    ends[adjacent] = starts[adjacent + 1]
    data, bounds = utf8_bytes(texts)
    keep_indices = np.flatnonzero(~interval_mask(len(data), starts, ends))
    cleaned_bytes = np.frombuffer(data, dtype=np.uint8)[keep_indices].tobytes()
    return bytes_to_string_array(
        cleaned_bytes, np.searchsorted(keep_indices, bounds)
    ).cast(pa.string())


@dataclass(frozen=True)
class Benchmark:
    """Test items that training documents must not contain.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. Items
    with no words match nothing; items with a null id are matched but omitted from `item_ids`. A
    benchmark larger than `lot_bytes` is broadcast in chunks, with one pass over the documents per
    chunk.

    Documents are evaluated independently, so duplicate rows get identical results. A null text has
    no words, and other columns pass through unchanged.
    """

    items: DataFrame
    item_id: str = "item_id"
    text: str = "text"
    window: int = WINDOW_WORDS
    lot_bytes: int = CHUNK_BYTES

    def find_in(
        self,
        docs: DataFrame,
        text: str = "text",
        threshold: float = CONTAMINATION_THRESHOLD,
    ) -> DataFrame:
        """Add or replace five columns describing each document's overlap with the benchmark.

        A word is a hit if it falls within any matching window. `n_words` and `n_hit` count all
        words and hits, `hit_words` holds the zero-based indices of the hits, and `item_ids` lists
        the matched item ids as sorted strings. `contaminated` is true if there is at least one hit
        and the fraction of words that are hits is at least `threshold`.
        """
        scanned, hits_col = self._scanned(docs, text)
        return scanned.withColumns(
            {
                "n_words": col(hits_col)["n_words"],
                "n_hit": size(col(hits_col)["hit_words"]).cast("bigint"),
                "hit_words": col(hits_col)["hit_words"],
                "item_ids": sort_array(
                    array_distinct(array_compact(f"{hits_col}.item_ids"))
                ),
                "contaminated": _is_contaminated(col(hits_col), threshold),
            }
        ).drop(hits_col)

    def remove_documents(
        self,
        docs: DataFrame,
        text: str = "text",
        threshold: float = CONTAMINATION_THRESHOLD,
    ) -> DataFrame:
        """Drop the rows that `find_in` flags as contaminated and return the rest unchanged."""
        scanned, hits_col = self._scanned(docs, text)
        return scanned.filter(~_is_contaminated(col(hits_col), threshold)).drop(
            hits_col
        )

    def remove_spans(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Remove each run of matched words from `text`, keeping all rows. A null text stays null."""

        @arrow_udf("string")
        def remove_spans_udf(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _remove_matched_spans(
                        texts[rows], RaggedArray.from_arrow(hit_words[rows])
                    )
                    for rows in iter_slices(texts)
                ]
            )

        scanned, hits_col = self._scanned(docs, text)
        cleaned_text = remove_spans_udf(sanitize_text(text), col(hits_col)["hit_words"])
        return scanned.withColumn(
            text, when(named(text).isNotNull(), cleaned_text)
        ).drop(hits_col)

    def _scanned(self, docs: DataFrame, text: str) -> tuple[DataFrame, str]:
        """Return `docs` with a struct column of hits across all chunks, and that column's name."""
        hits_col = temp_column_name()
        chunk_hits_col = temp_column_name()
        chunks = self._lots()
        scanned = docs.withColumn(hits_col, self._hits_in(next(chunks), text))
        for chunk in chunks:
            previous_hits, chunk_hits = col(hits_col), col(chunk_hits_col)
            merged_fields = [
                sort_array(array_union(previous_hits[field], chunk_hits[field])).alias(
                    field
                )
                for field in ("hit_words", "item_ids")
            ]
            scanned = (
                materialize(scanned)
                .withColumn(chunk_hits_col, self._hits_in(chunk, text))
                .withColumn(
                    hits_col,
                    struct(previous_hits["n_words"].alias("n_words"), *merged_fields),
                )
                .drop(chunk_hits_col)
            )
        return scanned, hits_col

    def _lots(self) -> Iterator[pa.Table]:
        """Yield the items in chunks of about `lot_bytes`; there is always at least one chunk."""
        ids = named(self.item_id).cast("string")
        items = self.items.select(
            ids.alias("id"), sanitize_text(self.text).alias("text")
        ).distinct()
        total_bytes = items.agg(
            F.sum(octet_length(concat_ws(" ", "id", "text")))
        ).first()[0]
        n_chunks = math.ceil((total_bytes or 1) / self.lot_bytes)
        for chunk_id in range(n_chunks):
            yield items.filter(
                pmod(xxhash64("id", "text"), n_chunks) == chunk_id
            ).toArrow()

    def _hits_in(self, lot: pa.Table, text: str) -> Column:
        words = Words.find(lot["text"].combine_chunks(), ALPHANUMERIC)
        # Broadcast plain tuples so executors can unpickle them without this package installed.
        window_tuples = [
            tuple(window_set) for window_set in _build_window_sets(words, self.window)
        ]
        sc = self.items.sparkSession.sparkContext
        broadcast_index = sc.broadcast(
            (window_tuples, words.spellings(), lot["id"].combine_chunks())
        )

        def scan(texts: pa.Array) -> tuple:
            raw_sets, item_tokens, ids = broadcast_index.value
            return _scan(
                texts, [WindowSet(*fields) for fields in raw_sets], item_tokens, ids
            )

        return apply_text_udf(text, scan, _HITS_SCHEMA, "scan_for_benchmark")


def _is_contaminated(hits: Column, threshold: float) -> Column:
    min_ratio = Fraction(threshold).limit_denominator()
    n_hit = size(hits["hit_words"]).cast("bigint")
    return (n_hit > 0) & (
        n_hit * min_ratio.denominator >= hits["n_words"] * min_ratio.numerator
    )
