"""Pack rows into NumPy blocks for iterative algorithms that scan the same data many times.

Rows are packed once. Each pass then transfers a few large values per partition to Python instead
of individual rows, and returns one partial result per partition for tree aggregation.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id
from pyspark.sql.types import StructType

from reelsift.runtime import cached, release_memory, small_batches, get_task_count

Block = dict[str, np.ndarray]

# A task holds several copies of a block in memory while serializing or deserializing it.
BLOCK_BYTES = 2 * 2**20
FAN_IN = 64
PACKED_SCHEMA = "block binary"
_BLOCKS_PER_PARTITION = 8


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column without nulls to a 1-D array, or 2-D if it holds equal-length lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_block(table: pa.Table | pa.RecordBatch) -> Block:
    """Convert all columns to NumPy arrays, keyed by column name."""
    return {name: to_numpy(table[name]) for name in table.column_names}


def concatenate(blocks: Sequence[Block]) -> Block:
    """Concatenate `blocks` row-wise into a single block."""
    return {
        name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]
    }


def serialize_blocks(values: Iterable, **columns: Sequence) -> pa.RecordBatch:
    """Build a batch with one row per value, pickled into the binary `block` column."""
    blocks = pa.array([cloudpickle.dumps(value) for value in values], pa.binary())
    return pa.record_batch({**columns, "block": blocks})


def packed_table(value: object) -> pa.Table:
    """Serialize a value into a single-row table that an `applyInArrow` function can return."""
    return pa.Table.from_batches([serialize_blocks([value])])


def deserialize_blocks(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator:
    """Yield the values stored by `serialize_blocks`."""
    for batch in batches:
        for block in batch["block"]:
            yield cloudpickle.loads(block.as_buffer())


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` on large blocks, releasing their memory at the end of each task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def pack_partitions(df: DataFrame) -> DataFrame:
    """Pack each partition's rows into blocks of bounded size without a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(buffered_batch.nbytes for buffered_batch in buffer) >= BLOCK_BYTES:
                yield serialize_blocks([to_block(pa.Table.from_batches(buffer))])
                buffer = []
        if buffer:
            yield serialize_blocks([to_block(pa.Table.from_batches(buffer))])

    return map_partitions(df, pack, PACKED_SCHEMA)


def pack_by_hash(
    df: DataFrame, hash_col: str, count: int, compact: Callable[[Block], Block] = dict
) -> DataFrame:
    """Hash-partition rows into `count` blocks whose content and order depend only on `hash_col`.

    `compact` is applied to each block before serialization.
    """

    def pack(table: pa.Table) -> pa.Table:
        return packed_table(compact(to_block(table.sort_by(hash_col))))

    bucketed_df = df.withColumn("block_no", pmod(hash_col, lit(count)).cast("int"))
    num_partitions = min(
        count, get_task_count(df.sparkSession, count // _BLOCKS_PER_PARTITION)
    )
    groups = bucketed_df.repartitionById(num_partitions, "block_no").groupBy("block_no")
    return groups.applyInArrow(pack, PACKED_SCHEMA)


class Blocks:
    """A cached DataFrame of serialized blocks."""

    def __init__(self, table: DataFrame):
        self.table = table
        self.partitions = table.rdd.getNumPartitions()

    def aggregate[T](
        self, summarize: Callable[[Block], T], merge: Callable[[T, T], T]
    ) -> T | None:
        """Tree-aggregate block summaries in a fixed order. Return None if there are no rows."""

        def make_reducer(map_fn: Callable) -> Callable:
            def reduce_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                results = map(map_fn, deserialize_blocks(batches))
                for first in results:
                    yield serialize_blocks([reduce(merge, results, first)])

            return reduce_partition

        partials_df = map_partitions(self.table, make_reducer(summarize), PACKED_SCHEMA)
        num_partitions = self.partitions
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            partials_df = (
                partials_df.withColumn("source", spark_partition_id())
                .repartitionById(num_partitions, "source")
                .sortWithinPartitions("source")
                .mapInArrow(make_reducer(lambda summary: summary), PACKED_SCHEMA)
            )
        summaries = [cloudpickle.loads(row.block) for row in partials_df.collect()]
        return reduce(merge, summaries) if summaries else None


@contextmanager
def cached_blocks(table: DataFrame) -> Iterator[Blocks]:
    """Cache serialized blocks for the duration of one fit, reading one or two per batch."""
    # Identical plans share a cache entry. A unique literal stops one fit unpersisting another's.
    tagged_df = table.withColumn("fit", lit(uuid.uuid4().hex))
    with small_batches(table.sparkSession), cached(tagged_df):
        yield Blocks(tagged_df)
