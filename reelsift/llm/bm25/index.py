"""Inverted index with size-bounded shards and corpus-wide statistics.

Shards are built within each input partition, without a shuffle. An index directory contains:

- `shards/`, a Parquet table with one row and one file per shard;
- `terms/`, a Parquet table with the document frequency of each term.

A term is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Terms
are stored as 64-bit hashes.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, count, inline
from pyspark.sql.pandas.types import from_arrow_schema

from reelsift.functions.columns import named
from reelsift.llm.arrays import (
    RaggedArray,
    unique_counts_per_row,
    mix_bits,
    offsets_to_row_indices,
)
from reelsift.llm.batches import (
    to_record_batch,
    map_batches,
    iter_slices,
    sanitize_text,
)
from reelsift.llm.words import ALPHANUMERIC, Words

SHARD_POSTINGS = 3_000_000
# Shard-local document indices are 16-bit integers.
SHARD_DOCS = 2**16

_SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.enable.dictionary": False,
}
_ARRAY_TYPES = {
    "doc_ids": "<i8",
    "doc_lengths": "<u4",
    "docs": "<u2",
    "frequencies": "<u4",
}
_SHARD_SCHEMA = pa.schema(
    {"lot": pa.float64(), "n_docs": pa.int64(), "n_words": pa.int64()}
    | {"terms": pa.list_(pa.int64()), "list_lengths": pa.list_(pa.int32())}
    | dict.fromkeys(_ARRAY_TYPES, pa.binary())
)


class Shard(NamedTuple):
    """Posting lists for the sorted `terms`, concatenated in `docs` and `frequencies`.

    `docs` contains indices into `doc_ids`. Both `doc_ids` and each posting list are sorted in
    ascending order.
    """

    terms: np.ndarray
    list_lengths: np.ndarray
    doc_ids: np.ndarray
    doc_lengths: np.ndarray
    docs: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def invert(cls, bags: list["_Bags"]) -> Self:
        """Build per-term posting lists from per-document term counts."""
        ids, lengths, terms_per_doc, terms, freqs = map(np.concatenate, zip(*bags))
        id_order = np.argsort(ids, kind="stable")
        docs = np.repeat(np.argsort(id_order).astype(np.uint16), terms_per_doc)
        vocabulary, term_indices = np.unique(terms, return_inverse=True)
        order = np.argsort(term_indices * SHARD_DOCS + docs)
        list_lengths = np.bincount(term_indices)
        return cls(
            vocabulary,
            list_lengths,
            ids[id_order],
            lengths[id_order],
            docs[order],
            freqs[order],
        )

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int) -> Self:
        """Deserialize a shard from one row of the shards table."""
        lists = (
            batch[name][row].values.to_numpy() for name in ("terms", "list_lengths")
        )
        arrays = (
            np.frombuffer(batch[n][row].as_buffer(), t) for n, t in _ARRAY_TYPES.items()
        )
        return cls(*lists, *arrays)

    def to_row(self) -> pa.RecordBatch:
        """Serialize the shard to a one-row batch. `lot` is a deterministic random key in [0, 1)."""
        sampling_key = int(mix_bits(self.doc_ids + 1).sum() >> np.uint64(11)) / 2**53
        arrays = [
            getattr(self, name).astype(t).tobytes() for name, t in _ARRAY_TYPES.items()
        ]
        metadata = [sampling_key, len(self.doc_ids), self.doc_lengths.sum()]
        values = [*metadata, self.terms, self.list_lengths.astype(np.int32), *arrays]
        return to_record_batch(_SHARD_SCHEMA, *([value] for value in values))


class _Bags(NamedTuple):
    """A batch of documents in bag-of-words form.

    `distinct` is the number of entries each document has in `terms` and `frequencies`.
    """

    ids: np.ndarray
    lengths: np.ndarray
    distinct: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray


def term_counts(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the sorted distinct term hashes of each text and their term frequencies."""
    words = Words.find(texts, ALPHANUMERIC)
    return unique_counts_per_row(
        RaggedArray(words.hashes().view(np.int64), words.bounds)
    )


def _iter_bags_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[_Bags]:
    for batch in batches:
        for chunk in pa.table(batch).to_batches(SHARD_DOCS):
            for row_slice in iter_slices(chunk["text"]):
                (terms, offsets), counts = term_counts(chunk["text"][row_slice])
                lengths = np.bincount(
                    offsets_to_row_indices(offsets), counts, len(offsets) - 1
                ).astype(np.int64)
                ids = chunk["doc_id"][row_slice].to_numpy()
                yield _Bags(
                    ids, lengths, np.diff(offsets), terms, counts.astype(np.uint32)
                )


def _shards(
    batches: Iterator[pa.RecordBatch], shard_postings: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_docs, n_postings = [], 0, 0
    for bags in _iter_bags_of_words(batches):
        if n_postings >= shard_postings or n_docs + len(bags.ids) > SHARD_DOCS:
            yield Shard.invert(buffer).to_row()
            buffer, n_docs, n_postings = [], 0, 0
        buffer.append(bags)
        n_docs = n_docs + len(bags.ids)
        n_postings = n_postings + len(bags.terms)
    if buffer:
        yield Shard.invert(buffer).to_row()


class SearchIndex:
    """A persisted inverted index with its shard, document and word counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.shards = spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
            f"{path}/shards"
        )
        self.terms = spark.read.schema("term bigint, holders bigint").parquet(
            f"{path}/terms"
        )
        totals = self.shards.agg(count("*"), F.sum("n_docs"), F.sum("n_words")).first()
        self.n_shards, self.n_docs, self.n_words = (total or 0 for total in totals)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        id_col: str = "doc_id",
        text_col: str = "text",
        shard_postings: int = SHARD_POSTINGS,
    ) -> Self:
        """Index the full text of each document and write the index to the new directory `path`.

        Each row with an integer ID is indexed as a document, including duplicates. Null text is
        treated as an empty document. Rows with a null ID and any extra columns are ignored.
        """
        spark = docs.sparkSession
        ids = named(id_col).cast("bigint")
        texts = docs.where(ids.isNotNull()).select(
            ids.alias("doc_id"), sanitize_text(text_col).alias("text")
        )
        shards = map_batches(
            texts, lambda batches: _shards(batches, shard_postings), _SHARD_SCHEMA
        )
        shards.write.options(**_SHARD_WRITE_OPTIONS).parquet(f"{path}/shards")

        stored_shards = spark.read.schema(shards.schema).parquet(f"{path}/shards")
        shard_doc_freqs = stored_shards.select(
            inline(arrays_zip("terms", "list_lengths"))
        )
        doc_freqs = (
            shard_doc_freqs.groupBy("terms").sum("list_lengths").toDF("term", "holders")
        )
        doc_freqs.write.parquet(f"{path}/terms")
        return cls(spark, path)
