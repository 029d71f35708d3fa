"""Exact quantiles for a small number of groups, using histogram refinement instead of a sort.

The first pass builds a log-scale histogram to locate the bucket containing each target rank. Later
passes subdivide only those buckets until each holds one distinct value. Two or three passes are
usually enough, and only bucket counts are shuffled, regardless of column cardinality.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log1p, signum, struct

from reelsift.operators.distribution import unpivot_numeric
from reelsift.operators.joins import join_lookup
from reelsift.runtime import collect_bounded, create_local_table

QUARTILE_EDGES = (0, 0.25, 0.5, 0.75, 1)
MAX_BUCKETS = 5_000_000
_BUCKETS_PER_LOG_UNIT = 256
_PARTS_PER_BUCKET = 2048


class _Bucket(NamedTuple):
    low: float
    high: float
    rows: int


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> dict[tuple, tuple[float, ...]]:
    """Compute linearly interpolated quantiles, keyed by non-null `by` values and column name."""
    keys = [*by, "column_name"]
    signed_log = signum("value") * log1p(F.abs("value"))
    histograms = _build_histogram(
        unpivot_numeric(df, columns, by), keys, signed_log * _BUCKETS_PER_LOG_UNIT
    )
    while unresolved := {
        (group, bucket)
        for group, buckets in histograms.items()
        for probability in probabilities
        for bucket in _find_bracketing_buckets(buckets, probability)[:2]
        if bucket.low < bucket.high
    }:
        values_df = unpivot_numeric(
            df, sorted({group[-1] for group, _ in unresolved}), by
        )
        for group, sub_buckets in _split_buckets(values_df, keys, unresolved).items():
            unsplit = [
                bucket
                for bucket in histograms[group]
                if (group, bucket) not in unresolved
            ]
            histograms[group] = sorted(unsplit + sub_buckets)

    def interpolate_quantile(buckets: list[_Bucket], probability: float) -> float:
        lower, upper, fraction = _find_bracketing_buckets(buckets, probability)
        return lower.low + (upper.low - lower.low) * fraction

    return {
        group: tuple(
            interpolate_quantile(buckets, probability) for probability in probabilities
        )
        for group, buckets in histograms.items()
    }


def _find_bracketing_buckets(
    buckets: list[_Bucket], probability: float
) -> tuple[_Bucket, _Bucket, float]:
    """Return the buckets of the two values bracketing a quantile, and the interpolation weight."""
    cum_counts = list(accumulate(bucket.rows for bucket in buckets))
    rank = (cum_counts[-1] - 1) * probability
    lo = bisect_right(cum_counts, math.floor(rank))
    hi = bisect_right(cum_counts, math.ceil(rank))
    return buckets[lo], buckets[hi], rank % 1


def _split_buckets(
    values: DataFrame, keys: list[str], buckets: set
) -> dict[tuple, list[_Bucket]]:
    schema = values.select(*keys, lit(0.0).alias("start"), lit(0.0).alias("end")).schema
    rows = [(*group, bucket.low, bucket.high) for group, bucket in buckets]
    ranges_df = create_local_table(values.sparkSession, rows, schema)
    value = col("value")
    start = col("start")
    end = col("end")
    joined_df = join_lookup(
        values, ranges_df, keys, "value", how="inner", table_rows=len(rows)
    )
    in_range_df = joined_df.filter(value.between(start, end))
    return _build_histogram(
        in_range_df, keys, (value - start) / (end - start) * _PARTS_PER_BUCKET, "start"
    )


def _build_histogram(
    values: DataFrame, keys: list[str], scaled_value: Column, *extra_keys: str
) -> dict[tuple, list[_Bucket]]:
    """Bucket by `floor(scaled_value)` and return each group's non-empty buckets, ascending."""
    buckets_df = (
        values.groupBy(*keys, *extra_keys, floor(scaled_value))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("rows"),
        )
        .select(struct(*keys).alias("group"), *_Bucket._fields)
    )
    rows = sorted(collect_bounded(buckets_df, MAX_BUCKETS, "histogram buckets"))
    return {
        tuple(group): [_Bucket(*row[1:]) for row in group_rows]
        for group, group_rows in groupby(rows, key=lambda row: row.group)
    }
