"""Evaluate audience rules for significance, redundancy and coverage at different thresholds."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched, product
from operator import add
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_except,
    bit_or,
    coalesce,
    col,
    explode,
    getbit,
    lit,
    shiftleft,
    size,
    sort_array,
    try_divide,
    when,
)

from reelsift.functions.numeric import exact_product
from reelsift.functions.tags import MASK_BITS, filter_items_by_prefix
from reelsift.operators.itemsets import RuleThresholds, merge_baskets, explode_subsets
from reelsift.plans.association import load_baskets
from reelsift.plans.catalogue import GENRE_PREFIX
from reelsift.plans.rule_book import RuleMiner, with_matching_rules
from reelsift.plans.settings import RuleSettings
from reelsift.runtime import create_local_table, materialize, run_concurrently

SIGNIFICANCE_LEVEL = 0.05
_COVERAGE_METRICS = (
    "rule_count",
    "segment_count",
    "genre_count",
    "matched_films",
    "explained_films",
)


def vet_audience_rules(
    spark: SparkSession, data_dir: str, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Test whether each audience rule's genres improve its confidence, and flag redundant rules.

    Among films matching the rule's context (its non-genre antecedents), a chi-square test checks
    for association between its genres and its segment, at the 5% level with Bonferroni correction.
    A rule is redundant if a proper subset of its antecedents has equal or higher confidence.
    All counts come from the frequent itemsets.
    """
    miner = RuleMiner(load_baskets(spark, data_dir), settings)
    rules = miner.audience_rules
    rule_keys = ["antecedents", "consequent"]
    context = array_except(
        "conditions", filter_items_by_prefix(col("conditions"), GENRE_PREFIX)
    )
    context_counts = _with_antecedent_subset_counts(
        rules.withColumn("part", context), miner.itemsets
    )
    subset_counts = _with_antecedent_subset_counts(
        explode_subsets(rules, "conditions", "part"), miner.itemsets
    )
    redundancy_flags = subset_counts.groupBy(rule_keys).agg(
        F.max(_confidence_gain() <= 0).alias("redundant")
    )

    n_films = col("part_baskets")
    n_in_segment = col("part_members")
    n_with_genres = col("antecedent_baskets").cast("double")
    marginal_product = (
        n_with_genres
        * (n_films - n_with_genres)
        * n_in_segment
        * (n_films - n_in_segment)
    )
    chi_square = try_divide(
        n_films * _confidence_gain().cast("double") ** 2, marginal_product
    )
    # With one degree of freedom, chi-square is the square of a standard normal variable.
    critical_value = (
        NormalDist().inv_cdf(SIGNIFICANCE_LEVEL / max(rules.count(), 1) / 2) ** 2
    )
    is_significant = (_confidence_gain() > 0) & coalesce(
        chi_square > critical_value, lit(False)
    )
    return context_counts.join(redundancy_flags, rule_keys, "left").select(
        *rule_keys,
        "confidence",
        n_films.alias("context_films"),
        (n_in_segment / n_films).alias("context_confidence"),
        (col("confidence") / (n_in_segment / n_films)).alias("genre_lift"),
        chi_square.alias("chi_square"),
        is_significant.alias("significant"),
        coalesce("redundant", lit(False)).alias("redundant"),
    )


def _with_antecedent_subset_counts(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add basket counts for the antecedent subset `part` and for `part` plus the consequent."""
    counts = itemsets.select("itemset", "baskets")
    subset_with_consequent = sort_array(array_append("part", col("consequent")))
    return (
        rules.withColumn("with_consequent", subset_with_consequent)
        .join(counts.toDF("with_consequent", "part_members"), "with_consequent")
        .join(counts.toDF("part", "part_baskets"), "part", "left")
        .withColumn("part_baskets", coalesce("part_baskets", "total"))
    )


def _confidence_gain() -> Column:
    """Return rule confidence minus subset confidence, cross-multiplied to an exact integer."""
    scaled_confidence = exact_product(col("baskets"), col("part_baskets"))
    return scaled_confidence - exact_product(
        col("part_members"), col("antecedent_baskets")
    )


def tune_rule_thresholds(
    spark: SparkSession,
    data_dir: str,
    support_pcts: Sequence[int] = (1, 2, 5),
    max_items: Sequence[int] = (2, 3, 4, 5),
    confidence_pcts: Sequence[int] = (40, 70),
    lift_pcts: Sequence[int] = (130, 300),
) -> DataFrame:
    """Count the segments, genres and films covered by audience rules for each threshold setting.

    A film is matched if it satisfies a rule's antecedents, and explained if it is also in that
    rule's segment. Rules are mined once, at the least restrictive thresholds. Each rule then gets a
    bitmask of the settings it meets, and masks are combined per segment, genre or basket with a
    bitwise OR.
    """
    grid = list(
        dict.fromkeys(product(support_pcts, max_items, confidence_pcts, lift_pcts))
    )
    min_thresholds = _build_thresholds(
        min(support_pcts), min(confidence_pcts), min(lift_pcts)
    )
    baskets = merge_baskets(load_baskets(spark, data_dir))
    miner = RuleMiner(
        baskets, RuleSettings(max(max_items), *[min_thresholds] * 3), weight="weight"
    )

    rows = []
    for settings in batched(grid, MASK_BITS):
        rules = miner.audience_rules.select(
            "conditions", "consequent", _build_settings_bitmask(settings)
        )
        coverage = _compute_coverage(
            materialize(rules), baskets, max(max_items), len(settings)
        )
        rows += [
            (*setting, *metrics) for setting, metrics in zip(settings, zip(*coverage))
        ]
    columns = [
        f"{name} int"
        for name in ("support_pct", "max_items", "confidence_pct", "lift_pct")
    ]
    return create_local_table(
        spark,
        rows,
        ", ".join(columns + [f"{name} bigint" for name in _COVERAGE_METRICS]),
    )


def _build_thresholds(*percentages: int) -> RuleThresholds:
    return RuleThresholds(*(percentage / 100 for percentage in percentages))


def _build_settings_bitmask(settings: Sequence[tuple[int, ...]]) -> Column:
    """Build a bitmask in which bit i is set if the rule meets setting i."""
    bits = []
    for bit, (support, max_items, confidence, lift) in enumerate(settings):
        is_met = _build_thresholds(support, confidence, lift).are_met() & (
            size("conditions") < max_items
        )
        bits.append(shiftleft(is_met.cast("bigint"), bit))
    return reduce(add, bits).alias("mask")


def _compute_coverage(
    rules: DataFrame, baskets: DataFrame, max_items: int, n_bits: int
) -> list[list[int]]:
    """Compute each metric in `_COVERAGE_METRICS` for each bit of the rules' `mask`."""
    combined_mask = bit_or("mask").alias("mask")
    genre_rules = rules.withColumn(
        "genre", explode(filter_items_by_prefix(col("conditions"), GENRE_PREFIX))
    )
    explained_mask = when(array_contains("items", col("consequent")), col("mask"))
    basket_masks = materialize(
        with_matching_rules(baskets, rules, "items", max_items)
        .groupBy("items", "weight")
        .agg(combined_mask, bit_or(explained_mask).alias("explains"))
    )

    def count_bits(
        df: DataFrame, column: str = "mask", weight: Column = lit(1)
    ) -> list[int]:
        weighted_flags = (getbit(column, lit(bit)) * weight for bit in range(n_bits))
        return [total or 0 for total in df.agg(*map(F.sum, weighted_flags)).first()]

    return run_concurrently(
        rules.sparkSession,
        lambda: count_bits(rules),
        lambda: count_bits(rules.groupBy("consequent").agg(combined_mask)),
        lambda: count_bits(genre_rules.groupBy("genre").agg(combined_mask)),
        lambda: count_bits(basket_masks, weight=col("weight")),
        lambda: count_bits(basket_masks, "explains", col("weight")),
    )
