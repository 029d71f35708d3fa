"""Row counts and tag composition for low-cardinality groupings, such as segments or classes."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
)

from reelsift.runtime import collect_bounded, materialize

# Segments are reviewed by people and used as model classes, so their cardinality must stay low.
MAX_GROUPS = 10_000
IMBALANCE_THRESHOLD = 0.5


def group_sizes(df: DataFrame, group_col: str) -> dict[int, int]:
    """Return the row count per non-null group ID, in ascending order of ID."""
    counts_df = df.filter(col(group_col).isNotNull()).groupBy(group_col).count()
    return dict(
        sorted(collect_bounded(counts_df, MAX_GROUPS, f"values of {group_col}"))
    )


def balance_ratio(sizes: Iterable[int]) -> float:
    """Return the ratio of the smallest to the largest group size, or 1 if there are no groups."""
    sizes = list(sizes)
    return min(sizes) / max(sizes) if sizes else 1.0


def is_imbalanced(sizes: Iterable[int], threshold: float = IMBALANCE_THRESHOLD) -> bool:
    """Return whether the groups are too imbalanced to train a classifier without rebalancing."""
    return balance_ratio(sizes) < threshold


def cross_join_groups(
    df: DataFrame, group_col: str, sizes: Mapping[int, int]
) -> DataFrame:
    """Cross join `df` with each group and its `group_size`, so reports can show zero counts."""
    ids, counts = (
        lit(list(values)).cast("array<bigint>") for values in (sizes, sizes.values())
    )
    return df.select(
        "*", explode(map_from_arrays(ids, counts)).alias(group_col, "group_size")
    )


def tag_composition(df: DataFrame, group_col: str, tags_col: str) -> DataFrame:
    """Count `rows` per group and `tag`, including zero counts, and add the `group_size`.

    Rows with a null group are excluded from the counts, but their tags are still listed.
    """
    # Append a null tag to every row so the same aggregation also yields the group sizes.
    exploded_df = df.select(
        group_col, explode(array_append(tags_col, lit(None))).alias("tag")
    )
    counts_df = materialize(
        exploded_df.groupBy(group_col, "tag").agg(count("*").alias("rows"))
    )
    totals_df = counts_df.filter(col("tag").isNull()).select(group_col, "rows").dropna()
    sizes = dict(collect_bounded(totals_df, MAX_GROUPS, f"values of {group_col}"))
    vocabulary_df = counts_df.select("tag").dropna().distinct()
    return (
        cross_join_groups(vocabulary_df, group_col, sizes)
        .withColumn("all_rows", lit(sum(sizes.values())).cast("bigint"))
        .join(counts_df, [group_col, "tag"], "left")
        .fillna({"rows": 0})
    )
