"""Shared DataFrame helpers for sampling, row replication and global running totals."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from reelsift.llm.batches import temp_column_name
from reelsift.runtime import create_local_table, settle

COPIES_PER_CHUNK = 100_000

_HASH_BUCKETS = 2**40


def hash_sample(df: DataFrame, key: Sequence[Column | str], max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows with the lowest `key` hashes, independent of partitioning.

    A prefilter keeps about twice that many rows, so the sort does not grow with the task count.
    """
    bucket = pmod(xxhash64(*key), _HASH_BUCKETS)
    fraction = 2 * max_rows / max(df.count(), 1)
    return df.filter(bucket < fraction * _HASH_BUCKETS).orderBy(bucket).limit(max_rows)


def replicate_rows(
    df: DataFrame, count_col: str, piece: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row `count_col` times (at least once), adding a one-based `copy` index.

    Copies are generated in chunks of `piece`, so one row's copies can be spread across tasks.
    """
    start_col = temp_column_name()
    chunks = df.withColumn(start_col, explode(sequence(lit(1), count_col, lit(piece))))
    copy_indices = sequence(
        start_col, least(col(start_col) + piece - 1, col(count_col))
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("copy", explode(copy_indices))
        .drop(start_col)
    )


def with_start_offset(
    df: DataFrame, value_col: str, sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Add `start`, the sum of `value_col` over all preceding rows when ordered by `sort_keys`.

    Each task sums one range partition, so no window or task processes the whole table.
    """

    @arrow_udf("bigint")
    def exclusive_cumsum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for batch in batches:
            values = batch.to_numpy().astype(np.int64)
            yield pa.array(total + np.cumsum(values) - values)
            total += values.sum()

    ordered = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    local_offsets = ordered.withColumns(
        {
            "part": spark_partition_id(),
            "start": exclusive_cumsum.asNondeterministic()(value_col),
        }
    )
    return add_partition_offsets(settle(local_offsets), value_col).drop("part")


def add_partition_offsets(materialized: DataFrame, value_col: str) -> DataFrame:
    """Convert `start` from a running total of `value_col` within each `part` to a global one.

    Each `part` is the output of one task, so only one row per task is collected and broadcast.
    """
    totals = dict(sorted(materialized.groupBy("part").sum(value_col).collect()))
    offset_rows = zip(totals, accumulate(totals.values(), initial=0))
    offsets = create_local_table(
        materialized.sparkSession, offset_rows, "part int, earlier bigint"
    )
    joined = materialized.join(broadcast(offsets), "part")
    return joined.withColumn("start", col("start") + col("earlier")).drop("earlier")
