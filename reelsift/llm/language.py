"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled text per task and aggregates the counts with Spark. The
model is a bucket-by-language matrix of log-probabilities whose size is independent of the corpus.
It is broadcast, and tasks multiply it with the sparse count matrix of each batch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from reelsift.functions.columns import named
from reelsift.llm.arrays import offsets_to_row_indices, find_run_offsets
from reelsift.llm.batches import (
    to_record_batch,
    apply_text_udf,
    map_batches,
    iter_slices,
    sanitize_text,
    temp_column_name,
    with_struct_fields,
)
from reelsift.llm.words import code_points
from reelsift.runtime import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 4_096
# Caps the broadcast matrix at 32 MB; with many languages, each gets fewer buckets.
MAX_MODEL_CELLS = 2**23

_CHUNK_CHARACTERS = 2**17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "bucket": pa.int32(), "count": pa.int64()}
)
_PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})


class SparseCounts(NamedTuple):
    """A sparse count matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to `max_order` characters into `2**bits` buckets.

    Text is lowercased, and each run of non-letter ASCII characters is collapsed to one space.
    """

    max_order: int
    bits: int

    def count(self, texts: pa.Array, row_indices: np.ndarray) -> Iterator[SparseCounts]:
        """Yield partial n-gram counts for `texts`, one sparse matrix per bounded-size chunk."""
        points, offsets = code_points(
            [f" {text.lower()} " for text in texts.to_pylist()]
        )
        is_separator = (points < 128) & ((points < ord("a")) | (points > ord("z")))
        keep_mask = ~(is_separator & np.roll(is_separator, 1))
        keep_mask[offsets[:-1]] = True
        points = np.where(is_separator, np.uint32(ord(" ")), points)[keep_mask]
        text_indices = offsets_to_row_indices(offsets)[keep_mask]

        key_type = np.min_scalar_type(
            max(int(row_indices.max()) + 1 << self.bits, 2**31)
        )
        row_keys = row_indices.astype(key_type) << self.bits
        for start in range(0, len(points), _CHUNK_CHARACTERS):
            chunk = slice(start, start + _CHUNK_CHARACTERS + self.max_order - 1)
            keys = self._cell_keys(points[chunk], text_indices[chunk], row_keys)
            run_offsets = find_run_offsets(keys)
            cells = keys[run_offsets[:-1]].astype(np.int64)
            yield SparseCounts(
                cells >> self.bits, cells % 2**self.bits, np.diff(run_offsets)
            )

    def _cell_keys(
        self, points: np.ndarray, texts: np.ndarray, row_keys: np.ndarray
    ) -> np.ndarray:
        """Return sorted (row, bucket) keys for the single-text n-grams starting in this chunk."""
        rows = row_keys[texts]
        hashes = np.ones(len(points), dtype=np.uint32)
        keys = []
        for step in range(min(self.max_order, len(points))):
            size = min(len(points) - step, _CHUNK_CHARACTERS)
            hashes = hashes[:size]
            hashes = (
                hashes ^ (hashes >> 15) ^ points[step : step + size]
            ) * _HASH_MULTIPLIER
            is_same_text = texts[:size] == texts[step : step + size]
            keys.append((rows[:size] | hashes >> (32 - self.bits))[is_same_text])
        return np.sort(np.concatenate(keys))


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with log-priors by language and log-likelihoods by bucket and language."""

    languages: list[str]
    hasher: NgramHasher
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text: str = "text",
        label: str = "lang",
        max_order: int = 3,
        bits: int = 18,
        smoothing: float = 0.1,
    ) -> Self:
        """Train on the full text of every row with a non-null label, including duplicates."""
        examples = labelled_df.select(
            named(label).alias("lang"), sanitize_text(text).alias("text")
        )
        examples = examples.filter(col("lang").isNotNull())
        lang_counts = collect_bounded(
            examples.groupBy("lang").count(), MAX_LANGUAGES, "languages"
        )
        lang_counts = dict(sorted(lang_counts))
        max_bits = int(math.log2(MAX_MODEL_CELLS / max(len(lang_counts), 1)))
        hasher = NgramHasher(max_order, min(bits, max_bits))

        counts = _count_by_language(examples, hasher, list(lang_counts))
        # Buckets unseen in training carry no signal, so their log-probabilities stay at zero.
        seen = counts.any(axis=1)
        smoothed = counts[seen] + smoothing
        log_probs = np.zeros(counts.shape, dtype=np.float32)
        log_probs[seen] = np.log(smoothed / smoothed.sum(axis=0))
        doc_counts = np.array(list(lang_counts.values()), dtype=float)
        return cls(
            list(lang_counts), hasher, np.log(doc_counts / doc_counts.sum()), log_probs
        )

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace `lang_pred` (most likely language) and `score` (posterior probability).

        All rows are kept. Ties go to the language that sorts first. Text that is null or has no
        letters gets "und" with a score of 0, as does all text if the model has no languages.
        """
        return with_struct_fields(docs, self._prediction(docs.sparkSession, text))

    def keep_identified(
        self, docs: DataFrame, text: str = "text", min_score: float = 0.5
    ) -> DataFrame:
        """Return the rows whose identified language scores at least `min_score`, unchanged."""
        temp_col = temp_column_name()
        score = col(temp_col)["score"]
        predicted_df = docs.withColumn(
            temp_col, self._prediction(docs.sparkSession, text)
        )
        return predicted_df.filter((score > 0) & (score >= min_score)).drop(temp_col)

    def _prediction(self, spark: SparkSession, text: str) -> Column:
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        hasher = self.hasher
        log_priors = self.log_priors
        languages = self.languages
        broadcast_log_probs = spark.sparkContext.broadcast(self.log_probabilities)

        def predict_batch(texts: pa.Array) -> tuple:
            scores = np.tile(log_priors, (len(texts), 1))
            for rows, buckets, counts in hasher.count(texts, np.arange(len(texts))):
                row_starts = find_run_offsets(rows)[:-1]
                terms = (
                    broadcast_log_probs.value.take(buckets, axis=0) * counts[:, None]
                )
                scores[rows[row_starts]] += np.add.reduceat(terms, row_starts)
            posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            best = pa.array(languages).take(scores.argmax(axis=1))
            has_alpha = pc.match_substring_regex(texts, r"\p{L}")
            return pc.if_else(has_alpha, best, UNDETERMINED), pc.if_else(
                has_alpha, posterior, 0.0
            )

        return apply_text_udf(
            text, predict_batch, _PREDICTION_SCHEMA, "predict_language"
        )


def _count_by_language(
    examples: DataFrame, hasher: NgramHasher, names: list[str]
) -> np.ndarray:
    """Return n-gram counts as a bucket-by-language matrix."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                labels = batch["lang"][chunk].dictionary_encode()
                for rows, *cells in hasher.count(
                    batch["text"][chunk], labels.indices.to_numpy()
                ):
                    yield to_record_batch(
                        _COUNTS_SCHEMA, labels.dictionary.take(rows), *cells
                    )

    totals_df = (
        map_batches(examples, count_ngrams, _COUNTS_SCHEMA)
        .groupBy("lang", "bucket")
        .sum("count")
    )
    languages, buckets, totals = totals_df.toArrow().columns
    counts = np.zeros((2**hasher.bits, len(names)))
    lang_indices = pc.index_in(languages, pa.array(names, pa.string()))
    counts[buckets.to_numpy(), lang_indices.to_numpy()] = totals.to_numpy()
    return counts
