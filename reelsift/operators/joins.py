"""Join helpers with size-checked broadcasts and skew handling for hot keys."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from reelsift.functions.columns import named
from reelsift.runtime import PINNED_ROWS, create_local_table

BROADCAST_BYTES = 256 * 2**20
SHARD_ROWS = 1_000_000
MAX_HOT_KEYS = 100_000
SHARD = "shard"
_CELL_BYTES = 16


def fits_broadcast(df: DataFrame, rows: int) -> bool:
    """Return whether `df` is small enough to broadcast. `rows` is an upper bound on its row count.

    Non-numeric columns, such as strings and arrays, are measured only above `PINNED_ROWS` rows.
    """
    estimated_bytes = rows * (len(df.columns) + 1) * _CELL_BYTES
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    if non_numeric_cols and rows > PINNED_ROWS and estimated_bytes <= BROADCAST_BYTES:
        row_string = struct(*map(named, non_numeric_cols)).cast("string")
        estimated_bytes += df.agg(F.sum(octet_length(row_string))).first()[0] or 0
    return estimated_bytes <= BROADCAST_BYTES


def shard_hot_keys(
    rows: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    row_key: str,
    rows_per_shard: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides with a `shard` column so that (`on`, `shard`) groups are evenly sized.

    Keys with more than `rows_per_shard` rows are split by a hash of `row_key`, and their matches in
    `right_df` are replicated to each shard. Only the `MAX_HOT_KEYS` most frequent keys are
    broadcast. If that limit is reached, all other keys use the smallest shard count among them.
    """
    hot_keys_df = (
        rows.groupBy(*on)
        .agg(ceil(count("*") / rows_per_shard).alias("shards"))
        .where(col("shards") > 1)
        .orderBy(desc("shards"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = hot_keys_df.collect()
    if not hot_keys:
        return rows.withColumn(SHARD, lit(0)), right_df.withColumn(SHARD, lit(0))

    shard_counts_df = broadcast(
        create_local_table(rows.sparkSession, hot_keys, hot_keys_df.schema)
    )
    default_shards = hot_keys[-1].shards if len(hot_keys) == MAX_HOT_KEYS else 1
    num_shards = coalesce("shards", lit(default_shards))
    salted_df = rows.join(shard_counts_df, list(on), "left").withColumn(
        SHARD, pmod(xxhash64(row_key), num_shards)
    )
    replicated_df = right_df.join(shard_counts_df, list(on), "left").withColumn(
        SHARD, explode(sequence(lit(0), num_shards - 1))
    )
    return salted_df.drop("shards"), replicated_df.drop("shards")


def sharded_cogroup(
    rows: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    row_key: str,
    rows_per_shard: int,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup both sides by salted key and apply `function` to each shard.

    Each call receives up to about `rows_per_shard` rows of a key and all its matches in `right_df`.
    Groups with no left-side rows are skipped. The caller must bound the `right_df` rows per key.
    """
    empty_table = to_arrow_schema(schema).empty_table()

    def process_shard(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        if not len(left_table):
            return empty_table
        return (
            function(left_table, right_table)
            .select(schema.names)
            .cast(empty_table.schema)
        )

    sides = shard_hot_keys(rows, right_df, on, row_key, rows_per_shard)
    # Fresh attribute IDs avoid ambiguous references when both sides come from the same DataFrame.
    left, right = (side.toDF(*side.columns).groupBy(*on, SHARD) for side in sides)
    return left.cogroup(right).applyInArrow(process_shard, schema)


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate grouped by `on` back to its source rows, allowing AQE skew join handling.

    AQE splits a skewed partition only if both sides come directly from a shuffle. An extra join
    key stops the aggregate from reusing its own partitioning, which would prevent the split.
    """
    left, right = (
        side.withColumn("_key_hash", xxhash64(*on)) for side in (rows, agg_df)
    )
    return left.join(right, [*on, "_key_hash"], how).drop("_key_hash")


def prefilter_by_keys(df: DataFrame, rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter a large `df` to the join keys in `rows` with a broadcast semi join.

    This avoids shuffling `df`. If the keys are too large to broadcast, `df` is returned unchanged.
    """
    keys_df = rows.select(*on)
    if not fits_broadcast(keys_df, keys_df.count()):
        return df
    return df.join(broadcast(keys_df.distinct()), list(on), "left_semi").select(
        df.columns
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_key: str,
    how: str = "left",
    table_rows: int | None = None,
) -> DataFrame:
    """Join a narrow `lookup_df` to `rows`, using a broadcast join if it fits, else a salted join.

    `lookup_df` is counted unless `table_rows` gives an upper bound, so it should be cheap to read
    twice. `row_key` is hashed for the salt and can be any column that varies within a join key.
    """
    if fits_broadcast(
        lookup_df, lookup_df.count() if table_rows is None else table_rows
    ):
        return rows.join(broadcast(lookup_df), list(on), how)
    rows, lookup_df = shard_hot_keys(rows, lookup_df, on, row_key, SHARD_ROWS)
    return rows.join(lookup_df, [*on, SHARD], how).drop(SHARD)
