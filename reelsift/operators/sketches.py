"""Approximate statistics from fixed-size sketches, built in one pass without shuffling rows."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from reelsift.functions.columns import double_array, named

# The relative rank error of a quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2^15 HyperLogLog registers give a standard error of about 0.6%.
HLL_REGISTER_BITS = 15


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return the exact non-null count (`filled`) and a `distinct_estimate` per `column_name`."""

    def summarize_column(name: str):
        # Hash the values first: the HLL sketch supports few types and ignores empty strings.
        hashed = when(named(name).isNotNull(), xxhash64(named(name)))
        estimate = hll_sketch_estimate(hll_sketch_agg(hashed, HLL_REGISTER_BITS))
        non_null_count = count(named(name))
        return struct(
            lit(name).alias("column_name"),
            non_null_count.alias("filled"),
            least(estimate, non_null_count).alias("distinct_estimate"),
        )

    return df.agg(array(*map(summarize_column, df.columns)).alias("columns")).select(
        inline("columns")
    )


def quartile_estimates(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Estimate quartiles 1-3 per group and column, along with the non-null count (`rows`)."""

    def summarize_column(name: str):
        estimates = percentile_approx(
            named(name).cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY
        )
        return struct(
            lit(name).alias("column_name"),
            count(named(name)).alias("rows"),
            estimates.alias("estimates"),
        )

    return (
        df.groupBy(*by)
        .agg(array(*map(summarize_column, columns)).alias("columns"))
        .select(*by, inline("columns"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .select(
            *by, "column_name", (col("index") + 1).alias("quartile"), "rows", "estimate"
        )
    )


def with_estimated_percentiles(
    df: DataFrame, prefixes: Mapping[str, str], num_quantiles: int = 1000
) -> DataFrame:
    """Add `<prefix>_pct`, a tie-averaged percentile rank accurate to about 1 / `num_quantiles`.

    A sketch gives evenly spaced quantiles of each column. A value's estimated rank is the fraction
    of quantiles below it plus half the fraction equal to it, which also handles heavy ties.
    """
    probabilities = double_array((np.arange(num_quantiles) + 0.5) / num_quantiles)
    sketches = df.agg(
        *[
            struct(
                count(named(column)),
                percentile_approx(
                    named(column).cast("double"), probabilities, QUANTILE_ACCURACY
                ),
            )
            for column in prefixes
        ]
    ).first()

    for (column, prefix), (num_rows, sketch) in zip(prefixes.items(), sketches):
        if not num_rows:
            df = df.withColumn(f"{prefix}_pct", lit(None).cast("double"))
            continue
        # Create one bucket per distinct quantile and one per gap between adjacent quantiles.
        edges = np.unique([-np.inf, *sketch, *np.nextafter(sketch, np.inf)])
        rank_sums = np.searchsorted(sketch, edges, "left") + np.searchsorted(
            sketch, edges, "right"
        )
        estimates = double_array(
            np.minimum(rank_sums / (2 * num_quantiles) + 0.5 / num_rows, 1.0)
        )
        bucketizer = Bucketizer(
            splits=[*edges, np.inf], inputCol=column, outputCol="_bucket"
        )
        df = (
            bucketizer.transform(df)
            .withColumn(f"{prefix}_pct", estimates[col("_bucket").cast("int")])
            .drop("_bucket")
        )
    return df
