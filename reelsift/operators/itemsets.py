"""Frequent itemset and association rule mining with Apriori (Agrawal and Srikant, 1994).

MLlib's FP-growth has no length limit, does not support weights or groups, and yields only
single-item consequents. This implementation first aggregates duplicate baskets into weighted rows,
then extends only the previous level's frequent itemsets at each level.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    getbit,
    lit,
    posexplode_outer,
    sequence,
    size,
)

from reelsift.functions.numeric import (
    exact_product,
    fraction_at_least,
    fraction_sort_key,
)
from reelsift.operators.joins import join_lookup
from reelsift.runtime import materialize, materialize_aggregate, spread


def merge_baskets(
    baskets: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Deduplicate baskets by group and `items`, summing `weight`, and materialize the result."""
    weighted_df = baskets.groupBy(*by, "items").agg(
        F.sum(weight or lit(1)).alias("weight")
    )
    return spread(materialize(weighted_df))


def explode_subsets(
    df: DataFrame, items_col: str, subset_col: str, complement_col: str | None = None
) -> DataFrame:
    """Emit one row per non-empty proper subset of `items_col`, optionally with its complement."""

    def filter_by_bit(bit: int) -> Column:
        return F.filter(items_col, lambda _, index: getbit("_split", index) == bit)

    max_mask = F.pow(lit(2), size(items_col)).cast("bigint") - 2
    return (
        df.filter(size(items_col) > 1)
        .withColumn("_split", explode(sequence(lit(1), max_mask)))
        .withColumns(
            {subset_col: filter_by_bit(1)}
            | ({complement_col: filter_by_bit(0)} if complement_col else {})
        )
        .drop("_split")
    )


def mine_itemsets(
    baskets: DataFrame,
    min_support: float,
    max_items: int,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Find all itemsets of up to `max_items` items that meet `min_support` within their group.

    `baskets.items` must be sorted and deduplicated; each row counts `weight` times. The result has
    `by`, the sorted `itemset`, the number of `baskets` containing it and the group's `total`.
    """
    weighted_df = merge_baskets(baskets, by, weight)
    totals_df = weighted_df.groupBy(*by).agg(F.sum("weight").alias("total"))
    if by:
        totals_df, num_groups = materialize_aggregate(totals_df)
        weighted_df = join_lookup(
            weighted_df, totals_df, by, "items", how="inner", table_rows=num_groups
        )
    else:
        weighted_df = weighted_df.withColumn(
            "total", lit(totals_df.first().total).cast("bigint")
        )

    # One row per basket and frequent itemset it contains. Each item has its own column, which is
    # much cheaper to group by than an array. `last` is the last item's index in the basket.
    prefixes_df = weighted_df.withColumn("last", lit(-1))
    item_cols = []
    level_dfs = []
    for length in range(1, max_items + 1):
        item_cols.append(f"item_{length}")
        candidates_df = (
            prefixes_df.select(
                "*", posexplode_outer("items").alias("index", item_cols[-1])
            )
            .filter(col("index") > col("last"))
            .select(*weighted_df.columns, *item_cols, col("index").alias("last"))
        )
        frequent_df, num_frequent = materialize_aggregate(
            candidates_df.groupBy(*by, *item_cols, "total")
            .agg(F.sum("weight").alias("baskets"))
            .filter(fraction_at_least(col("baskets"), col("total"), min_support))
        )
        level_dfs.append(
            frequent_df.select(
                *by, array(item_cols).alias("itemset"), "baskets", "total"
            )
        )
        if length == max_items or not num_frequent:
            break
        join_keys = [*by, *item_cols]
        prefixes_df = join_lookup(
            candidates_df,
            frequent_df.select(join_keys),
            join_keys,
            "items",
            "left_semi",
            num_frequent,
        )
    return reduce(DataFrame.unionByName, level_dfs)


def derive_rules(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Generate every split of each frequent itemset into non-empty `antecedents` and `consequents`.

    Both sides are also frequent, so their counts come from `itemsets` without rescanning baskets.
    """
    rules_df = explode_subsets(itemsets, "itemset", "antecedents", "consequents").drop(
        "itemset"
    )
    for side in ("antecedent", "consequent"):
        counts_df = itemsets.select(
            *by,
            col("itemset").alias(f"{side}s"),
            col("baskets").alias(f"{side}_baskets"),
        )
        rules_df = rules_df.join(counts_df, [*by, f"{side}s"])
    return with_rule_metrics(rules_df)


def _confidence() -> tuple[Column, Column]:
    return col("baskets"), col("antecedent_baskets")


def _lift() -> tuple[Column, Column]:
    return (
        exact_product(col("baskets"), col("total")),
        exact_product(col("antecedent_baskets"), col("consequent_baskets")),
    )


def with_rule_metrics(rules: DataFrame) -> DataFrame:
    """Add `support`, `confidence` and `lift`, plus exact sort keys for confidence and lift.

    Requires the counts `baskets` (both sides), `antecedent_baskets`, `consequent_baskets` and
    `total`.
    """
    observed, expected = _lift()
    return rules.withColumns(
        {
            "support": col("baskets") / col("total"),
            "confidence": col("baskets") / col("antecedent_baskets"),
            "lift": observed.cast("double") / expected.cast("double"),
            "confidence_key": fraction_sort_key(*_confidence()),
            "lift_key": fraction_sort_key(observed, expected),
        }
    )


@dataclass(frozen=True)
class RuleThresholds:
    """Inclusive minimum thresholds for association rule metrics."""

    support: float = 0.0
    confidence: float = 0.0
    lift: float = 0.0

    def are_met(self) -> Column:
        """Return whether a rule meets all three thresholds, comparing counts as exact fractions."""
        return (
            fraction_at_least(col("baskets"), col("total"), self.support)
            & fraction_at_least(*_confidence(), self.confidence)
            & fraction_at_least(*_lift(), self.lift)
        )
