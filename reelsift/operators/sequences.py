"""Count value changes in long ordered sequences, such as a film's revision history.

A sequence summary describes consecutive rows by their count (`rows`), `first` and `last` values,
and number of `changes`. Adjacent summaries are mergeable, so a history can be aggregated
incrementally, and a late-arriving row only requires recomputing its own segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, get, lag, lead, size, when


def merge_sequence_summaries(
    summaries_df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge each group's summaries in `order` into one. Each group runs in a single task."""
    window = Window.partitionBy(*by).orderBy(*order)
    prev_last = lag("last").over(window)
    next_first = lead("first").over(window)
    boundary_change = when(prev_last != col("first"), 1).otherwise(0)
    return (
        summaries_df.select(
            *by,
            "rows",
            when(prev_last.isNull(), col("first")).alias("first"),
            when(next_first.isNull(), col("last")).alias("last"),
            (col("changes") + boundary_change).alias("changes"),
        )
        .groupBy(*by)
        .agg(
            F.sum("rows").alias("rows"),
            F.max("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("changes").alias("changes"),
        )
    )


def summarize_sequence(values: Column) -> list[Column]:
    """Return the summary columns for a non-empty array of consecutive values."""
    changed_values = F.filter(values, lambda value, i: value != get(values, i - 1))
    return [
        size(values).cast("bigint").alias("rows"),
        element_at(values, 1).alias("first"),
        element_at(values, -1).alias("last"),
        size(changed_values).cast("bigint").alias("changes"),
    ]
