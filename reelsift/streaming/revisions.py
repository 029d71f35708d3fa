"""Streaming transformations for results that depend on each film's latest revision."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelsift.plans.refresh import REVISION_ORDER
from reelsift.sources.files import is_complete, write_table

# A Python UDF call costs about 1,000x as much as processing one film in it, so state is bucketed.
# The checkpoint depends on the bucket count, so it cannot change once a stream has started.
STATE_BUCKETS = 8_192
_CATALOGUE_TIME = -(2**63)
_REVISION_STATE_SCHEMA = pa.schema(
    {
        "film_id": pa.string(),
        "time": pa.int64(),
        "revision_id": pa.int64(),
        "values": pa.string(),
    }
)


def revision_time() -> Column:
    """Return a revision's event time in epoch microseconds, regardless of session time zone."""
    elapsed = col("revised_at") - lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("bigint")


def latest(*columns: Column | str) -> Column:
    """Return an aggregate expression that selects a struct of `columns` from the latest revision."""
    return max_by(struct(*columns), struct(*REVISION_ORDER))


def seed_with_catalogue(
    revisions_df: DataFrame, films_df: DataFrame, path: str
) -> DataFrame:
    """Add the catalogue's films to the first micro-batch, with null revision metadata.

    `films_df` is written to `path` on the first run only, so it seeds the state exactly once.
    """
    spark = revisions_df.sparkSession
    if not is_complete(spark, path):
        write_table(films_df, path)
    seed_df = spark.readStream.schema(films_df.schema).parquet(path)
    return revisions_df.unionByName(seed_df, allowMissingColumns=True)


def to_changelog(
    revisions_df: DataFrame, columns: Sequence[str], net: bool = False
) -> DataFrame:
    """Return a changelog of `columns`, with `sign` 1 for insertions and -1 for retractions.

    Applying it incrementally maintains any sum over the films' current values. Values from
    `seed_with_catalogue` are treated as already counted. A micro-batch reads and rewrites only the
    state buckets of its own films. If `net` is true, each bucket emits one row per distinct set of
    values, with `sign` holding the net change.
    """
    encoded_df = revisions_df.select(
        "film_id",
        coalesce(revision_time(), lit(_CATALOGUE_TIME)),
        coalesce("revision_id", lit(0)),
        to_json(struct(*columns)),
    ).toDF("film_id", "time", "revision_id", "values")
    changes_df = (
        encoded_df.mapInArrow(_drop_superseded_revisions, encoded_df.schema)
        .withColumn("bucket", pmod(xxhash64("film_id"), lit(STATE_BUCKETS)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _compute_net_changes if net else _update_bucket_state,
            outputStructType="values string, sign bigint",
            stateStructType="films binary",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    decoded_values = from_json("values", revisions_df.select(*columns).schema)
    return changes_df.withColumn("values", decoded_values).select("values.*", "sign")


def _drop_superseded_revisions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep only seed rows and each film's latest revision per Arrow batch to limit shuffle skew."""
    for batch in batches:
        film_idx = (
            batch["film_id"]
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        is_repeated = np.bincount(film_idx)[film_idx] > 1
        yield batch.filter(~is_repeated)
        repeated_rows = batch.filter(is_repeated)
        sorted_rows = repeated_rows.sort_by(
            [(name, "ascending") for name in batch.column_names]
        )
        film_idx = sorted_rows["film_id"].dictionary_encode().indices.to_numpy()
        is_latest = np.diff(film_idx, append=-1) != 0
        yield sorted_rows.filter(
            is_latest | (sorted_rows["time"].to_numpy() == _CATALOGUE_TIME)
        )


def _update_bucket_state(
    _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a bucket's state to the latest revision per film and yield the changelog rows."""
    state_batches = pa.ipc.open_stream(state.get[0]) if state.exists else []
    stored = pa.Table.from_batches(state_batches, _REVISION_STATE_SCHEMA)
    incoming = [
        pa.table(
            [chunk[name].to_numpy() for name in _REVISION_STATE_SCHEMA.names],
            schema=_REVISION_STATE_SCHEMA,
        )
        for chunk in chunks
    ]
    rows = pa.concat_tables([stored, *incoming]).combine_chunks()
    sort_idx = pc.sort_indices(
        rows, [(name, "ascending") for name in _REVISION_STATE_SCHEMA.names]
    )
    rows = rows.take(sort_idx)
    is_stored = sort_idx.to_numpy() < len(stored)
    film_idx = (
        rows["film_id"]
        .chunk(0)
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    first_idx = np.flatnonzero(np.diff(film_idx, prepend=-1))
    latest_idx = np.append(first_idx[1:], len(film_idx)) - 1

    # Index of each film's previously counted row (from state or the seed), or -1 if there is none.
    prev_idx = np.where(
        rows["time"].to_numpy()[first_idx] == _CATALOGUE_TIME, first_idx, -1
    )
    prev_idx[film_idx[is_stored]] = np.flatnonzero(is_stored)
    if not is_stored[latest_idx].all():
        state.update((_serialize_table(rows.take(latest_idx)),))
    values = rows["values"].to_numpy()
    is_changed = (prev_idx < 0) | (values[latest_idx] != values[prev_idx])
    insert_idx = latest_idx[is_changed]
    retract_idx = prev_idx[is_changed & (prev_idx >= 0)]
    signs = np.repeat([1, -1], [len(insert_idx), len(retract_idx)])
    yield pd.DataFrame(
        {"values": values[np.append(insert_idx, retract_idx)], "sign": signs}
    )


def _compute_net_changes(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    for changes_pdf in _update_bucket_state(key, chunks, state):
        value_idx, unique_values = pd.factorize(changes_pdf["values"].to_numpy())
        deltas = np.bincount(value_idx, changes_pdf["sign"].to_numpy()).astype(np.int64)
        yield pd.DataFrame(
            {"values": unique_values[deltas != 0], "sign": deltas[deltas != 0]}
        )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
