"""Exact percentile ranks and medians, computed on distinct values rather than on rows.

A *distribution* is a DataFrame with one row per group and distinct non-null `value`:

- `ties`: number of rows with this value;
- `below`: number of rows in the group with a smaller value;
- `total`: number of rows in the group with a non-null value.

Counts are pre-aggregated before the shuffle, so even a heavily skewed value costs one row per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnan, isnotnull, least, lit, when

from reelsift.functions.columns import named
from reelsift.operators.joins import join_lookup
from reelsift.operators.ordering import with_running_total
from reelsift.runtime import materialize


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric `columns` to (`by`, `column_name`, `value`), dropping nulls and NaNs."""
    numeric_df = df.select(
        *by, *[named(name).cast("double").alias(name) for name in columns]
    )
    long_df = numeric_df.unpivot(
        list(by), [named(name) for name in columns], "column_name", "value"
    )
    return long_df.filter(isnotnull("value") & ~isnan("value"))


def build_cumulative_distribution(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a distribution from (`by`, `value`, `ties`) rows, summing counts of repeated values."""
    value_counts_df = counts.groupBy(*by, "value").agg(F.sum("ties").alias("ties"))
    return with_running_total(value_counts_df, "ties", ["value"], by)


def value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the distributions of `columns`, grouped by `column_name`, in one pass over `df`."""
    return build_cumulative_distribution(
        unpivot_numeric(df, columns).withColumn("ties", lit(1)), ["column_name"]
    )


def medians(distribution: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact `median` per `by` group. Use when there are too many groups to collect."""

    def get_value_at(position: Column) -> Column:
        in_range = position.between(col("below"), col("below") + col("ties") - 1)
        return F.max(when(in_range, col("value")))

    midpoint = (col("total") - 1) / 2
    median = (get_value_at(floor(midpoint)) + get_value_at(ceil(midpoint))) / 2
    return distribution.groupBy(*by).agg(median.alias("median"))


class Ranking:
    """A lookup of ranks per `column_name`, where tied values share their average rank."""

    def __init__(self, distribution: DataFrame):
        self.distribution = materialize(distribution)
        self._sizes = dict(self.distribution.groupBy("column_name").count().collect())

    def attach(
        self, df: DataFrame, row_key: str, prefixes: Mapping[str, str]
    ) -> DataFrame:
        """Add `<prefix>_pct` and `<prefix>_rank2` for each column-to-prefix entry in `prefixes`.

        `_pct` is the average rank divided by the value count, capped at 1; nulls stay null.
        `_rank2` is twice the average rank, an integer that allows exact comparisons.
        """
        rank2 = 2 * col("below") + col("ties") + 1
        percentile = when(col("total") > 0, least(rank2 / (2 * col("total")), lit(1.0)))
        for column, prefix in prefixes.items():
            ranks_df = self.distribution.filter(col("column_name") == column).select(
                col("value").alias("_value"),
                percentile.alias(f"{prefix}_pct"),
                rank2.alias(f"{prefix}_rank2"),
            )
            keyed_df = df.withColumn("_value", named(column).cast("double"))
            num_ranks = self._sizes.get(column, 0)
            df = join_lookup(
                keyed_df, ranks_df, ["_value"], row_key, table_rows=num_ranks
            ).drop("_value")
        return df
