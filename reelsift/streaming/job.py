"""Base class and state store configuration for streaming jobs.

Per-film and per-revision state is kept in Spark's RocksDB state store. A micro-batch reads and
updates only its own keys and appends the changes to the job's tables, so its cost does not grow
with the history. There is no watermark, so late data is never dropped. Jobs that retract old
values bucket their state by film and rewrite only the buckets affected by a batch.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelsift.runtime import materialize
from reelsift.sources.versioned import UpsertTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan that emits the changed rows for each micro-batch."""

    @abstractmethod
    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes. Must be idempotent for a given `batch_id`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all data processed so far."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background, with a trigger like `processingTime="5 minutes"`."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Evaluating the batch commits its state, which must happen once, even on replay.
            self.store(materialize(batch_df), batch_id)

        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(write_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _use_default_state_settings(stream_df.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def compact(self) -> None:
        """Compact upsert tables to keep reads fast. Optional, and safe while the stream runs."""
        for table in vars(self).values():
            if isinstance(table, UpsertTable):
                table.compact()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        self.compact()
        return self.result()


@contextmanager
def _use_default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
