"""Mix sources by target weight into shuffled shards, each a representative sample of the mix.

1. Each source gets a target word count. Its documents are repeated over epochs, in a seeded random
   order, until they reach the target. That stream is split into blocks, forming the source's quota.
2. A binary tree over the shards splits the quotas. Each node divides its blocks between its two
   children with one multivariate hypergeometric draw, matching the distribution of a global
   shuffle. A task computes a shard's allocation by traversing from the root to that leaf.
3. The leaves get disjoint ranges of each source's sample indices, and a keyed permutation maps
   those indices to blocks. Every block is therefore assigned exactly once.
4. Documents are shuffled within each shard.

Planning uses only IDs and sizes. The result is deterministic for a given input and seed, regardless
of partitioning.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    regexp_count,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from reelsift.functions.columns import named
from reelsift.llm.arrays import GOLDEN_RATIO_64, mix_bits, ranges
from reelsift.llm.batches import to_record_batch, map_batches, sanitize_text
from reelsift.llm.frames import replicate_rows, with_start_offset
from reelsift.operators.joins import join_aggregate
from reelsift.runtime import collect_bounded, create_local_table, settle, get_task_count

Source = str | None
Weights = Mapping[Source, float]

MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler requires fewer than 10**9 items, so larger mixes use larger blocks.
MAX_BLOCKS = 9 * 10**8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROW_KEY = ["key", "copy"]
_BLOCK_SCHEMA = pa.schema(
    {"source_no": pa.int32(), "block": pa.int64(), "shard": pa.int32()}
)
_BLOCKS_PER_TASK = 1_000_000
_SOURCE_SCHEMA = "source_no int, source string, source_size bigint, target double, source_start bigint"


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `volume` times the input word count, capped at `max_epochs` epochs."""

    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 2**12
    shard_words: int = 2**23
    seed: int = 0


def allocate_by_weight(
    total: Fraction, weights: Sequence[float], limits: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess over a source's limit to the others."""
    shares = [Fraction(0)] * len(weights)
    active_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(active_weights, key=lambda i: limits[i] / active_weights[i]):
        shares[source] = min(
            Fraction(limits[source]), total * active_weights[source] / remaining_weight
        )
        total -= shares[source]
        remaining_weight -= active_weights[source]
    return shares


def shard_quota(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and block count allocated to `shard` from each source's quota."""
    total = int(quotas.sum())
    starts = np.zeros_like(quotas)
    low, high = 0, num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_blocks = total * middle // num_shards - total * low // num_shards
        rng = np.random.default_rng([seed, low, high])
        left_quotas = rng.multivariate_hypergeometric(quotas, left_blocks)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            starts = starts + left_quotas
            low = middle
    return starts, quotas


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` defined by its key.

    Uses a Feistel network over the next power of four with cycle walking: the network is reapplied
    until the result is in range. The permutation is never materialized.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    results = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = results[pending] >> bits
        right = results[pending] & mask
        for _ in range(4):
            key = mix_bits(key) + GOLDEN_RATIO_64
            left, right = right, left ^ (mix_bits(right + key) & mask)
        results[pending] = (left << bits) | right
        pending = pending[results[pending] >= sizes[pending]]
    return results.astype(np.int64)


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Return the shard assignment for every block of every source."""
    keys = np.random.default_rng(seed).integers(2**63, size=len(quotas))

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                starts, counts = shard_quota(quotas, num_shards, shard, seed)
                sources = np.repeat(np.arange(len(quotas)), counts)
                blocks = permute(ranges(starts, counts), quotas[sources], keys[sources])
                yield to_record_batch(
                    _BLOCK_SCHEMA, sources, blocks, np.full(len(blocks), shard)
                )

    num_tasks = min(
        num_shards, get_task_count(spark, int(quotas.sum()) // _BLOCKS_PER_TASK)
    )
    return map_batches(
        spark.range(num_shards, numPartitions=num_tasks), assign_blocks, _BLOCK_SCHEMA
    )


class Mix:
    """A sampling plan for `docs`: which documents are sampled, how often, and into which shard.

    `weights` maps sources to weights, or is a callable that builds that mapping from the input's
    sources, sorted by code point with null last. Sources without a weight are excluded.

    Documents are never split, so a source misses its target by at most half a document. Documents
    with no words (including null text) are never sampled. Null is a valid source and a valid ID.
    Duplicate rows are sampled separately.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights | Callable[[list[Source]], Weights],
        settings: MixSettings = MixSettings(),
        doc_id: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ):
        self._docs = docs
        self._settings = settings
        self._spark = docs.sparkSession
        metadata_cols = (
            named(name).cast("string") for name in docs.columns if name != text
        )
        # Only duplicate rows share a join key. Wrapping it in a struct makes the join null-safe.
        self._key = struct(
            named(doc_id).alias("doc_id"),
            named(source).cast("string").alias("source"),
            xxhash64(named(text), to_json(array(*metadata_cols))).alias("row_hash"),
        )
        word_count = regexp_count(sanitize_text(text), lit(_WORD_PATTERN)).cast(
            "bigint"
        )
        key_counts_df = docs.groupBy(
            self._key.alias("key"), word_count.alias("size")
        ).count()
        self._sized = settle(replicate_rows(key_counts_df, "count"))

        sizes = self._source_sizes()
        source_weights = weights(list(sizes)) if callable(weights) else weights
        if any(weight < 0 for weight in source_weights.values()):
            raise ValueError("Weights must not be negative.")
        targets = allocate_by_weight(
            Fraction(settings.volume) * sum(sizes.values()),
            [source_weights.get(name, 0) for name in sizes],
            [settings.max_epochs * size for size in sizes.values()],
        )
        self.targets: dict[Source, float] = dict(zip(sizes, map(float, targets)))
        self.shards = max(1, math.ceil(sum(targets) / settings.shard_words))
        starts = accumulate(sizes.values(), initial=0)
        rows = zip(
            range(len(sizes)), sizes, sizes.values(), self.targets.values(), starts
        )
        self._sources = create_local_table(self._spark, rows, _SOURCE_SCHEMA)
        self._draws = self._draw()

    def documents(self, shard_column: str | None = None) -> DataFrame:
        """Return the sampled rows with all columns, in random order, one partition per shard."""
        keyed_df = self._docs.select(self._key.alias("key"), struct("*").alias("row"))
        if self._sized.filter("copy > 1").isEmpty():
            sampled_df = keyed_df.join(self._draws.hint("shuffle_hash"), "key")
        else:
            # Deduplicate to one row per join key; that key's samples can be spread across tasks.
            sampled_df = join_aggregate(
                self._draws, keyed_df.dropDuplicates(["key"]), ["key"]
            )
        sort_key = xxhash64(lit(self._settings.seed), "epoch", *_ROW_KEY)
        sharded_df = sampled_df.repartitionById(
            self.shards, "shard"
        ).sortWithinPartitions(sort_key)
        mixed_df = sharded_df.select("row", "shard")
        if shard_column:
            mixed_df = mixed_df.withColumn(
                "row", col("row").withField(shard_column, col("shard"))
            )
        return mixed_df.select("row.*")

    def usage(self) -> DataFrame:
        """Return each input row's size, source size, source target and sampled size, in words."""
        sample_counts_df = self._draws.groupBy(_ROW_KEY).agg(count("*").alias("times"))
        usage_df = self._with_source(self._sized).join(
            sample_counts_df, _ROW_KEY, "left"
        )
        return usage_df.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * coalesce("times", lit(0))).alias("taken"),
            "source",
        )

    def _source_sizes(self) -> dict[Source, int]:
        totals_df = self._sized.groupBy("key.source").sum("size")
        rows = collect_bounded(totals_df, MAX_SOURCES, "sources")
        return dict(sorted(rows, key=lambda row: (row[0] is None, row[0])))

    def _with_source(self, df: DataFrame) -> DataFrame:
        join_condition = col("key.source").eqNullSafe(col("source"))
        return df.join(broadcast(self._sources), join_condition)

    def _draw(self) -> DataFrame:
        """Return one (key, copy, epoch, shard) row for each time a document is sampled."""
        seed = self._settings.seed
        targets = np.array(list(self.targets.values()))
        block_words = max(
            self._settings.block_words, math.ceil(targets.sum() / MAX_BLOCKS)
        )
        quotas = np.ceil(targets / block_words).astype(np.int64)

        non_empty_df = self._sized.filter("size > 0").select(*_ROW_KEY, "size")
        sort_keys = [
            asc_nulls_last("key.source"),
            xxhash64(lit(seed), *_ROW_KEY),
            *_ROW_KEY,
        ]
        offsets_df = self._with_source(
            with_start_offset(non_empty_df, "size", sort_keys)
        )
        # Assign each document to the block that contains its midpoint.
        base_midpoint = col("start") - col("source_start") + col("size") / 2
        midpoint = base_midpoint + col("epoch") * col("source_size")
        last_epoch = floor(col("target") / col("source_size"))
        sampled_df = (
            offsets_df.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
            .filter(midpoint < col("target"))
            .select(
                *_ROW_KEY,
                "epoch",
                "source_no",
                floor(midpoint / block_words).alias("block"),
            )
        )
        # Avoid a broadcast join: Spark underestimates this table's size from its few input rows.
        blocks_df = _assign_blocks_to_shards(
            self._spark, quotas, self.shards, seed
        ).hint("shuffle_hash")
        return sampled_df.join(blocks_df, ["source_no", "block"]).select(
            *_ROW_KEY, "epoch", "shard"
        )
