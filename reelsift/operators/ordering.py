"""Skew-resistant row numbering, running totals and top-k.

A window over a low-cardinality partition key runs in only a few tasks. These operators instead
range-partition on the sort order, compute within each partition, and add the group's offset from
preceding partitions. The offset table has one row per non-empty (group, partition) pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from reelsift.functions.columns import named
from reelsift.operators.joins import join_lookup
from reelsift.runtime import materialize, materialize_aggregate

Order = Sequence[Column | str]

# Groups up to this size fit in one task, so range partitioning would cost more than it saves.
SLICE_ROWS = 1_000_000
_SLICE_KEYS = ["_group", "_slice"]
_SMALL_SLICE_COUNT = 1_000


def _with_offsets(
    df: DataFrame, by: Sequence[str], amount: Column, row_key: str, *extra_aggs: Column
) -> DataFrame:
    """Add group sums of `amount` over preceding partitions (`_before`) and overall (`_total`)."""
    # Each job resamples range boundaries, so materialize the partitions before reading them twice.
    # Wrapping the group columns in a struct makes the join key null-safe.
    keyed_df = materialize(df).withColumn(
        "_group", struct(*by) if by else col("_slice") >= 0
    )
    window = Window.partitionBy("_group")
    offsets_df, num_rows = materialize_aggregate(
        keyed_df.groupBy(_SLICE_KEYS)
        .agg(F.sum(amount).alias("_amount"), *extra_aggs)
        .withColumns(
            {
                "_before": F.sum("_amount").over(window.orderBy("_slice"))
                - col("_amount"),
                "_total": F.sum("_amount").over(window),
            }
        ),
        may_be_large=keyed_df.rdd.getNumPartitions() > _SMALL_SLICE_COUNT,
    )
    return join_lookup(
        keyed_df, offsets_df, _SLICE_KEYS, row_key, how="inner", table_rows=num_rows
    )


def with_row_index(
    df: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    name: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a 0-based row index within each `by` group, sorted by `order`, which should have no ties.

    If `size` is given, also add a column of that name with the group's row count.
    """
    sorted_df = (
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    offset_df = _with_offsets(
        sorted_df, by, lit(1), "_serial", F.min("_serial").alias("_first")
    )
    row_index = col("_before") + col("_serial") - col("_first")
    size_cols = [col("_total").alias(size)] if size else []
    return offset_df.select(*map(named, df.columns), row_index.alias(name), *size_cols)


def with_running_total(
    df: DataFrame, amount: str, order: Order, by: Sequence[str]
) -> DataFrame:
    """Add each group's exclusive running sum of `amount` (`below`) and overall sum (`total`)."""
    df = materialize(df)

    def sum_preceding(*keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(window) - col(amount)

    if df.groupBy(*by).count().filter(col("count") > SLICE_ROWS).isEmpty():
        total = F.sum(amount).over(Window.partitionBy(*by))
        return df.withColumns({"below": sum_preceding(*by), "total": total})

    partitioned_df = df.repartitionByRange(*by, *order).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned_df = partitioned_df.withColumn("_within", sum_preceding("_slice", *by))
    return _with_offsets(partitioned_df, by, col(amount), "_within").select(
        *df.columns,
        (col("_before") + col("_within")).alias("below"),
        col("_total").alias("total"),
    )


def top_k(df: DataFrame, order: Order, k: int, name: str = "place") -> DataFrame:
    """Return the first `k` rows by `order`, ranked from 1. Each task emits at most `k` rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(name, row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int, name: str = "place"
) -> DataFrame:
    """Return the first `k` rows of each group, ranked from 1.

    Spark also applies the limit map-side, so a skewed group shuffles at most `k` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, rank).filter(col(name) <= k)


def latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row that sorts highest on the `version` columns."""
    version_desc = [desc(column) for column in version]
    return top_k_per_group(df, key, version_desc, 1, name="_age").drop("_age")
