"""Count filter: prune documents with too few shared shingles to match any other document.

This cheap pass eliminates most documents. Shingles are shuffled as 32-bit hashes (`marks`), packed
into one array per batch and bucket. Hash collisions can only inflate a document's shared count, so
there are no false negatives. Each batch emits a shingle once, which keeps even the most frequent
shingles from skewing a bucket.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from reelsift.llm.arrays import (
    RaggedArray,
    list_array,
    mix_bits,
    offsets_to_row_indices,
    find_run_offsets,
)
from reelsift.llm.batches import to_record_batch, map_batches, iter_slices
from reelsift.llm.jaccard.shingles import Similarity
from reelsift.runtime import get_task_count

BATCH_BYTES = 4 * 2**20
# A bucket receives the shingles of about this much text.
BUCKET_BYTES = 24 * 2**20
# Above this limit, a task processes several buckets sequentially.
_MAX_TASKS = 200_000

# Partial counts per document: `sizes` is its shingle count, and `shared` adds to its shared count.
_COUNT_FIELDS = dict.fromkeys(["docs", "sizes", "shared"], pa.list_(pa.int64()))
_COUNT_PACKET_SCHEMA = pa.schema({"bucket": pa.int32()} | _COUNT_FIELDS)
_HASH_PACKET_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "marks": pa.list_(pa.int32()),
        "owners": pa.list_(pa.int64()),
    }
    | {"common_marks": pa.list_(pa.int32())}
    | _COUNT_FIELDS
)
_SCREENING_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_shingles": pa.int64(), "may_link": pa.bool_()}
)


def screen_candidates(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (doc_id, n_shingles, may_link) for each id in the (doc_id, text) input."""
    total_bytes = texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    num_buckets = get_task_count(
        texts.sparkSession, math.ceil(total_bytes / BUCKET_BYTES)
    )
    num_tasks = min(num_buckets, _MAX_TASKS)

    def emit_hash_packets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], BATCH_BYTES):
                shingle_sets = similarity.shingle_sets(batch["text"][rows])
                yield _build_hash_packets(
                    batch["doc_id"][rows].to_numpy(), shingle_sets, num_buckets
                )

    def count_shared_hashes(packets: pa.Table) -> pa.Table:
        return pa.table(_build_count_packets(packets, num_buckets))

    def flag_candidates(packets: pa.Table) -> pa.Table:
        doc_ids, sizes, shared_counts = _aggregate_by_doc(
            *(_flatten_column(packets, name) for name in _COUNT_FIELDS)
        )
        may_link = (sizes > 0) & (shared_counts >= similarity.least_overlap(sizes))
        return pa.table(to_record_batch(_SCREENING_SCHEMA, doc_ids, sizes, may_link))

    return (
        map_batches(texts, emit_hash_packets, _HASH_PACKET_SCHEMA)
        .repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(count_shared_hashes, from_arrow_schema(_COUNT_PACKET_SCHEMA))
        .repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(flag_candidates, from_arrow_schema(_SCREENING_SCHEMA))
    )


def _build_hash_packets(
    doc_ids: np.ndarray, shingle_sets: RaggedArray, num_buckets: int
) -> pa.RecordBatch:
    """Bucket a batch's shingle hashes, with the owner's id if unique and as common otherwise."""
    order = np.argsort(shingle_sets.values)
    run_offsets = find_run_offsets(shingle_sets.values[order])
    first_indices = order[run_offsets[:-1]]
    is_unique = np.diff(run_offsets) == 1
    unique_hashes = shingle_sets.values[first_indices[is_unique]]
    common_hashes = shingle_sets.values[first_indices[~is_unique]]
    owner_rows = offsets_to_row_indices(shingle_sets.bounds)[first_indices[is_unique]]
    # Sort by owner so the document ids stored alongside the hashes compress well.
    owner_order = np.argsort(
        owner_rows.astype(np.min_scalar_type(len(doc_ids))), kind="stable"
    )
    unique_hashes = unique_hashes[owner_order]
    owner_rows = owner_rows[owner_order]
    sizes = np.diff(shingle_sets.bounds)
    return _pack(
        _HASH_PACKET_SCHEMA,
        num_buckets,
        (unique_hashes, [unique_hashes.astype(np.int32), doc_ids[owner_rows]]),
        (common_hashes, [common_hashes.astype(np.int32)]),
        (
            doc_ids,
            [doc_ids, sizes, sizes - np.bincount(owner_rows, minlength=len(doc_ids))],
        ),
    )


def _build_count_packets(packets: pa.Table, num_buckets: int) -> pa.RecordBatch:
    """Increment the owner's shared count for every hash that another batch also emitted."""
    owner_ids = _flatten_column(packets, "owners")
    hashes = np.concatenate(
        [_flatten_column(packets, "marks"), _flatten_column(packets, "common_marks")]
    )
    order = np.argsort(hashes)
    duplicate_positions = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_shared = np.zeros(len(hashes), dtype=bool)
    is_shared[order[duplicate_positions]] = is_shared[
        order[duplicate_positions + 1]
    ] = True

    doc_ids, shared_counts = np.unique(
        owner_ids[is_shared[: len(owner_ids)]], return_counts=True
    )
    increments = [doc_ids, np.zeros_like(shared_counts), shared_counts]
    partial_counts = [
        np.append(_flatten_column(packets, name), values)
        for name, values in zip(_COUNT_FIELDS, increments)
    ]
    return _pack(_COUNT_PACKET_SCHEMA, num_buckets, (partial_counts[0], partial_counts))


def _aggregate_by_doc(
    doc_ids: np.ndarray, sizes: np.ndarray, shared_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    order = np.argsort(doc_ids)
    run_starts = find_run_offsets(doc_ids[order])[:-1]
    max_sizes = np.maximum.reduceat(sizes[order], run_starts)
    return (
        doc_ids[order[run_starts]],
        max_sizes,
        np.add.reduceat(shared_counts[order], run_starts),
    )


def _pack(
    schema: pa.Schema, num_buckets: int, *tables: tuple[np.ndarray, list[np.ndarray]]
) -> pa.RecordBatch:
    """Hash-partition (keys, columns) tables into one row per bucket, with one array per column."""
    bucket_dtype = np.min_scalar_type(num_buckets)
    bucket_ids_by_table = [
        (mix_bits(keys) % np.uint64(num_buckets)).astype(bucket_dtype)
        for keys, _ in tables
    ]
    nonempty_buckets = np.unique(np.concatenate(bucket_ids_by_table))
    arrays = []
    for bucket_ids, (_, columns) in zip(bucket_ids_by_table, tables):
        order = np.argsort(bucket_ids, kind="stable")
        offsets = np.append(
            np.searchsorted(bucket_ids[order], nonempty_buckets), len(order)
        )
        arrays += [list_array(column[order], offsets) for column in columns]
    return to_record_batch(schema, nonempty_buckets, *arrays)


def _flatten_column(packets: pa.Table, name: str) -> np.ndarray:
    return RaggedArray.from_arrow(packets[name]).values
