"""Helpers for processing Arrow batches in Spark tasks, chunked by byte size, not row count."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from reelsift.functions.columns import named
from reelsift.llm.arrays import find_run_offsets
from reelsift.runtime import release_memory

# Vectorized code uses tens of bytes per byte of text and is fastest when data fits in CPU cache.
SLICE_BYTES = 2**20


def sanitize_text(text_col: str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(named(text_col)), lit(""))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of about `slice_bytes`. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy()
    offsets = find_run_offsets(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes
    ).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def to_record_batch(schema: pa.Schema, *columns: Iterable) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, cast to match `schema`."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def rows_to_batches(
    schema: pa.Schema, rows: Iterable[tuple], batch_bytes: int = 8 * SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of about `batch_bytes` each."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) if isinstance(value, bytes | str) else 64 for value in row
        )
        if buffered_bytes >= batch_bytes:
            yield to_record_batch(schema, *zip(*buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield to_record_batch(schema, *zip(*buffer))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func` to each partition's iterator of record batches."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    apply.__name__ = func.__name__
    return df.mapInArrow(apply, from_arrow_schema(schema))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to each partition's row iterator, for sequential work such as writing a file."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return rows_to_batches(schema, func(rows))

    return map_batches(df, apply, schema)


def apply_text_udf(
    column: str, func: Callable[[pa.Array], tuple], schema: pa.Schema, udf_name: str
) -> Column:
    """Apply `func` to slices of a text column as an Arrow UDF, returning a struct column.

    Only the text column is serialized to Python workers; the other columns stay in the JVM.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield to_record_batch(schema, *func(texts[row_slice])).to_struct_array()
        release_memory()

    apply.__name__ = udf_name
    # The UDF is pure, but is marked nondeterministic so that Catalyst does not duplicate it in
    # every filter on its result.
    return arrow_udf(apply, from_arrow_schema(schema)).asNondeterministic()(
        sanitize_text(column)
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in fields}).drop(
        temp_col
    )
