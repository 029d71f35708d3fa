"""Exact token counts without materializing token ids.

A tokenizer splits each pre-token independently, so a document's token count is the sum of
frequency times subword count (`pieces`) over its distinct pre-tokens. The model therefore runs once
per distinct pre-token in the corpus, and the results are joined back to the documents.

A bounded set of the most frequent pre-tokens is broadcast for a map-side join. These are the hot
keys and account for nearly all occurrences. Only rare pre-tokens go through a shuffle join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    octet_length,
    struct,
    when,
    xxhash64,
)

from reelsift.functions.columns import named
from reelsift.llm.arrays import (
    RaggedArray,
    unique_counts_per_row,
    offsets_to_row_indices,
)
from reelsift.llm.batches import (
    to_record_batch,
    map_batches,
    iter_slices,
    sanitize_text,
)
from reelsift.llm.frames import replicate_rows
from reelsift.llm.tokens.tokenizer import (
    BATCH_BYTES,
    BatchTokenizer,
    broadcast_tokenizer,
)
from reelsift.runtime import settle

# Together, these limits cap the broadcast size at 40 MB.
FREQUENT_PRE_TOKENS = 500_000
MAX_FREQUENT_BYTES = 64

_ROW_KEY = ["doc_id", "text_hash"]
_OCCURRENCES_SCHEMA = pa.schema({"pre_token": pa.string(), "occurrences": pa.int64()})
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_bytes": pa.int64(),
        "counted": pa.int64(),
        "pre_token": pa.string(),
        "frequency": pa.int64(),
    }
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    doc_id: str = "doc_id",
    text: str = "text",
    frequent: int = FREQUENT_PRE_TOKENS,
) -> DataFrame:
    """Return the integer `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row's full text.

    Null text is treated as empty. Rows are counted independently, including duplicate rows and
    rows with duplicate or null ids. Other columns are ignored. `frequent` limits the number of
    broadcast pre-tokens and does not affect the result.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts = docs.select(
        named(doc_id).cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    )
    vocabulary = settle(_build_vocabulary(texts, tokenizer_bc))
    frequent_bc = docs.sparkSession.sparkContext.broadcast(
        _get_frequent_pre_tokens(vocabulary, frequent)
    )

    # Per-document subtotal rows have a null pre-token, so salt the join key to avoid skew.
    salt = when(col("pre_token").isNull(), xxhash64(*_ROW_KEY)).otherwise(0)
    partial_counts = _compute_partial_counts(
        texts, tokenizer_bc, frequent_bc
    ).withColumn("key", struct("pre_token", salt))
    unsalted_key = struct("pre_token", lit(0).cast("bigint"))
    piece_counts = vocabulary.select(unsalted_key.alias("key"), "pieces")
    token_count = coalesce("counted", col("frequency") * col("pieces"))
    # Aggregate duplicate rows together, since generated row ids could change on task retry.
    totals = (
        partial_counts.join(piece_counts.hint("shuffle_hash"), "key", "left")
        .groupBy(_ROW_KEY)
        .agg(F.max("n_bytes"), F.sum(token_count), count("n_bytes"))
        .toDF(*_ROW_KEY, "n_bytes", "tokens", "copies")
    )
    replicated = replicate_rows(totals, "copies")
    return replicated.selectExpr("doc_id", "n_bytes", "tokens div copies AS n_tokens")


def _build_vocabulary(texts: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Return each distinct pre-token with its occurrence count and subword count."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = BatchTokenizer(tokenizer_bc.value)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], BATCH_BYTES):
                pre_tokens, index_slices = tokenizer.pre_tokenize(
                    batch["text"][row_slice]
                )
                counts = (
                    np.bincount(indices.values, minlength=len(pre_tokens))
                    for indices in index_slices
                )
                yield to_record_batch(_OCCURRENCES_SCHEMA, pre_tokens, sum(counts))

    @arrow_udf("bigint")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = BatchTokenizer(tokenizer_bc.value)
        for pre_tokens in batches:
            yield pa.array(tokenizer.count_pieces(pre_tokens), pa.int64())

    return (
        map_batches(texts.select("text"), count_occurrences, _OCCURRENCES_SCHEMA)
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", count_pieces("pre_token"))
    )


def _get_frequent_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Select up to `limit` short pre-tokens, with subword counts, using a frequency histogram."""
    candidates = vocabulary.filter(octet_length("pre_token") <= MAX_FREQUENT_BYTES)
    binned = candidates.withColumn("grade", floor(4 * log2("occurrences")))
    selected_bins, cumulative_count = [], 0
    for bin_id, bin_count in sorted(
        binned.groupBy("grade").count().collect(), reverse=True
    ):
        cumulative_count += bin_count
        if cumulative_count <= limit:
            selected_bins.append(bin_id)
    return (
        binned.filter(col("grade").isin(selected_bins))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _compute_partial_counts(
    texts: DataFrame, tokenizer_bc: Broadcast, frequent_bc: Broadcast
) -> DataFrame:
    """Return, per document, a subtotal row for frequent pre-tokens and a row per rare pre-token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BatchTokenizer(tokenizer_bc.value)
        for batch in batches:
            for docs in (
                batch[row_slice]
                for row_slice in iter_slices(batch["text"], BATCH_BYTES)
            ):
                pre_tokens, index_slices = tokenizer.pre_tokenize(docs["text"])
                lookup_indices = pc.index_in(pre_tokens, frequent_bc.value["pre_token"])
                piece_counts = (
                    frequent_bc.value["pieces"]
                    .take(lookup_indices)
                    .fill_null(-1)
                    .to_numpy()
                )
                for row_slice, indices in zip(iter_slices(docs["text"]), index_slices):
                    yield from _partial_counts_for_slice(
                        docs[row_slice], indices, pre_tokens, piece_counts
                    )

    return map_batches(
        texts.withColumn("text_hash", xxhash64("text")),
        count_partition,
        _PARTIAL_COUNTS_SCHEMA,
    )


def _partial_counts_for_slice(
    docs: pa.RecordBatch,
    indices: RaggedArray,
    pre_tokens: pa.Array,
    piece_counts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield document subtotals, then frequencies of rare pre-tokens (-1 in `piece_counts`)."""
    (unique_indices, offsets), frequencies = unique_counts_per_row(indices)
    row_indices = offsets_to_row_indices(offsets)
    nulls = pa.nulls(len(docs))
    subtotals = np.bincount(
        row_indices, frequencies * piece_counts[unique_indices].clip(0), len(docs)
    ).astype(np.int64)
    keys = docs.select(_ROW_KEY)
    yield to_record_batch(
        _PARTIAL_COUNTS_SCHEMA,
        *keys.columns,
        pc.binary_length(docs["text"]),
        subtotals,
        nulls,
        nulls,
    )

    rare = np.flatnonzero(piece_counts[unique_indices] < 0)
    key_columns = keys.take(row_indices[rare]).columns
    nulls = pa.nulls(len(rare))
    yield to_record_batch(
        _PARTIAL_COUNTS_SCHEMA,
        *key_columns,
        nulls,
        nulls,
        pre_tokens.take(unique_indices[rare]),
        frequencies[rare],
    )
