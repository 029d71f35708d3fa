"""Runtime helpers for checkpointing, caching, collecting small results and managing parallelism."""

import ctypes
import platform
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from types import SimpleNamespace

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PINNED_ROWS = 20_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


class TooManyValuesError(ValueError):
    """Raised when fitted state, such as a vocabulary or class list, exceeds its size limit."""


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set unless in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reelsift-"))
    return context.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return `output_dir` if given, otherwise a unique path for `job` in the shared directory."""
    return output_dir or f"{get_shared_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def release_shuffles(df: DataFrame) -> None:
    """Clean up the shuffle files of a DataFrame that has been collected or materialized.

    Spark would otherwise keep them until the next garbage collection, up to 30 minutes later.
    """
    df.rdd.cleanShuffleDependencies(blocking=True)


def release_memory() -> None:
    """Release memory freed by a finished task to the operating system.

    An executor keeps more Python workers than it has cores, and each idle worker would otherwise
    retain its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def settle(df: DataFrame) -> DataFrame:
    """Materialize a shuffle-heavy result and immediately clean up its shuffle files."""
    materialized = materialize(df)
    release_shuffles(df)
    return materialized


def materialize_aggregate(
    df: DataFrame, may_be_large: bool = False
) -> tuple[DataFrame, int]:
    """Compute a typically small aggregate for reuse, and return it with its row count.

    Results of up to `PINNED_ROWS` rows are inlined into downstream plans, saving a job per use.
    Larger results are checkpointed. With `may_be_large`, `df` is checkpointed before the size check.
    """
    source = materialize(df) if may_be_large else df
    head = source.limit(PINNED_ROWS + 1).collect()
    if len(head) <= PINNED_ROWS:
        return create_local_table(df.sparkSession, head, df.schema), len(head)
    materialized = source if may_be_large else materialize(df)
    return materialized, materialized.count()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` while an iterative job reads it. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Cap Arrow batches of large rows at `BATCH_BYTES`, or at the session's limit if smaller.

    With Spark's 64 MB default, a Python worker's memory would grow with its partition size.
    Concurrent jobs share the setting, and the last one to exit restores the original value.
    """
    # Stored on the session: a global would be serialized with task code, and locks can't be pickled.
    state = vars(spark).setdefault(
        "_small_batches", SimpleNamespace(lock=threading.Lock(), jobs=0)
    )
    with state.lock:
        if not state.jobs:
            state.former = spark.conf.get(BATCH_SETTING, None)
            if state.former is None or _parse_byte_size(state.former) > BATCH_BYTES:
                spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        state.jobs += 1
    try:
        yield
    finally:
        with state.lock:
            state.jobs -= 1
            if not state.jobs:
                if state.former is None:
                    spark.conf.unset(BATCH_SETTING)
                else:
                    spark.conf.set(BATCH_SETTING, state.former)


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as `1000`, `512k` or `64MB`, into bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def get_task_count(spark: SparkSession, wanted: int = 1) -> int:
    """Return the task count for a compute-bound stage: `wanted`, but at least one per core."""
    return max(wanted, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scanned or materialized table if it would leave most cores idle.

    Tables that already have enough partitions, as large ones do, are returned unchanged.
    """
    num_cores = get_task_count(df.sparkSession)
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising rather than truncating if they exceed `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyValuesError(
            f"Expected at most {limit:,} {description}, but found more."
        )
    return rows


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Convert fitted state, such as centres or scores, to a DataFrame that needs no job to read."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_once: int | None = None
) -> list:
    """Submit independent Spark actions, by default all at once; return their results in order."""
    with ThreadPoolExecutor(max_workers=at_once or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
