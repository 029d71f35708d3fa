"""Stage 4: mine association rules from genres and context to audience segments."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelsift.operators.encoding import multi_hot, tag_vocabulary
from reelsift.operators.itemsets import mine_itemsets
from reelsift.plans.catalogue import QUARTILE_LABELS, Catalogue, SegmentNames
from reelsift.plans.rule_book import (
    CONTEXT_COLUMNS,
    METRICS,
    RuleMiner,
    describe_itemsets,
    build_lift_matrix,
    segment_item,
    with_basket,
)
from reelsift.plans.settings import RuleSettings
from reelsift.runtime import materialize, resolve_output_dir, run_concurrently
from reelsift.sources.files import write_csv_report, write_table

NICHE_SUPPORT = 0.02
AUDIENCE_RULES_SCHEMA = (
    "antecedents string, consequent string, films bigint, support double, confidence double, "
    "lift double, place int, conditions array<string>"
)


def load_baskets(
    spark: SparkSession, data_dir: str, context: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Load the labelled films and add each film's basket of items."""
    catalogue = Catalogue.load_with_labels(spark, data_dir)
    names = SegmentNames.load(spark, data_dir)
    films = catalogue.labelled.withColumn("segment_name", names.report_name())
    return with_basket(catalogue.binned(films) if context else films, context)


def _load_rule_miner(
    spark: SparkSession, data_dir: str, settings: RuleSettings
) -> RuleMiner:
    return RuleMiner(load_baskets(spark, data_dir), settings)


def _write_top_rules(miner: RuleMiner, target_dir: str) -> DataFrame:
    top_rules = miner.top_per_segment()
    write_csv_report(top_rules, f"{target_dir}/top_rules", ["segment_place", "place"])
    return top_rules


def _write_exploratory_rules(miner: RuleMiner, target_dir: str) -> DataFrame:
    rules = miner.exploratory()
    write_csv_report(rules, f"{target_dir}/exploratory_rules", ["place"])
    return rules


def _write_max_lift(
    miner: RuleMiner, names: SegmentNames, target_dir: str
) -> DataFrame:
    keys = ["tag", "segment_name", "antecedents"]
    mentions = miner.genre_mentions().select(*keys, *METRICS)
    write_csv_report(mentions, f"{target_dir}/genre_mentions", keys)
    max_lifts = materialize(miner.max_genre_lift())
    matrix = build_lift_matrix(max_lifts, ["tag_place", "tag"], "max_lift", names)
    write_csv_report(matrix, f"{target_dir}/max_genre_lift", ["tag_place"])
    return max_lifts


def write_association(
    baskets: DataFrame, names: SegmentNames, target_dir: str, settings: RuleSettings
) -> DataFrame:
    """Mine the baskets, write the stage's tables and matrices, and return the audience rules."""
    miner = RuleMiner(baskets, settings)

    def write_audience_rules() -> DataFrame:
        rules = write_table(miner.ranked_audience_rules(), f"{target_dir}/rules").drop(
            "conditions"
        )
        write_csv_report(rules, f"{target_dir}/audience_rules", ["place"])
        return rules

    def write_single_genre_lift() -> None:
        matrix = build_lift_matrix(miner.single_genre_lift(), ["tag"], "lift", names)
        write_csv_report(matrix, f"{target_dir}/single_genre_lift", ["tag"])

    return run_concurrently(
        baskets.sparkSession,
        write_audience_rules,
        write_single_genre_lift,
        lambda: _write_top_rules(miner, target_dir),
        lambda: _write_max_lift(miner, names, target_dir),
        lambda: _write_exploratory_rules(miner, target_dir),
        lambda: write_csv_report(miner.summary(), f"{target_dir}/summary"),
    )[0]


def mine_audience_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Return all audience rules for the labelled films, ranked by descending lift.

    Also writes these rules, the top rules per segment, both lift matrices, the exploratory rules
    and a summary.
    """
    baskets = load_baskets(spark, data_dir)
    names = SegmentNames.load(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir, "associate")
    return write_association(baskets, names, target_dir, settings)


def film_baskets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each labelled film's basket and write a multi-hot encoded copy to `baskets_wide`."""
    target_dir = resolve_output_dir(spark, output_dir, "baskets")
    baskets = materialize(load_baskets(spark, data_dir).select("film_id", "items"))
    wide_df = multi_hot(
        baskets, "items", tag_vocabulary(baskets, "items"), data_type="boolean"
    )
    write_table(wide_df.drop("items"), f"{target_dir}/baskets_wide")
    return baskets


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = RuleSettings().min_support,
    max_items: int = RuleSettings.max_items,
) -> DataFrame:
    """Mine frequent itemsets from labelled films (default: up to 4 items, 5% minimum support)."""
    return describe_itemsets(
        mine_itemsets(load_baskets(spark, data_dir), min_support, max_items)
    )


def approximate_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine niche itemsets with at least 2% support among the labelled films.

    The supports are exact even though an estimate would suffice, because merging duplicate baskets
    already reduces a large catalogue about as much as sampling would.
    """
    return frequent_itemsets(spark, data_dir, NICHE_SUPPORT).select(
        "itemset", "item_count", col("support").alias("support_estimate")
    )


def association_rules(
    spark: SparkSession, data_dir: str, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return all rules meeting the minimum lift (default 1.2), including multi-consequent rules."""
    miner = _load_rule_miner(spark, data_dir, settings)
    return miner.rules.filter("is_any_rule").select(
        "antecedents", "consequents", *METRICS
    )


def top_rules_per_segment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Return the top eight rules by lift for each segment and write them to `top_rules`."""
    miner = _load_rule_miner(spark, data_dir, settings)
    return _write_top_rules(miner, resolve_output_dir(spark, output_dir, "top-rules"))


def single_genre_lift(
    spark: SparkSession,
    data_dir: str,
    settings: RuleSettings = RuleSettings(),
    fill: float | None = 1.0,
) -> DataFrame:
    """Build the genre-by-segment lift matrix from rules whose only antecedent is a genre.

    Cells without a rule are set to `fill`. Pass None to distinguish them from a measured lift of
    1.0 (independence).
    """
    miner = RuleMiner(
        load_baskets(spark, data_dir, context=()), replace(settings, max_items=2)
    )
    return miner.single_genre_lift(fill)


def max_genre_lift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Return the maximum lift per genre and segment across all rules containing that genre.

    Also writes `genre_mentions` (long format) and `max_genre_lift` (wide format).
    """
    miner = _load_rule_miner(spark, data_dir, settings)
    names = SegmentNames.load(spark, data_dir)
    return _write_max_lift(
        miner, names, resolve_output_dir(spark, output_dir, "max-lift")
    )


def exploratory_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Write and return the top 30 rules with a genre antecedent and no segment consequent."""
    miner = _load_rule_miner(spark, data_dir, settings)
    return _write_exploratory_rules(
        miner, resolve_output_dir(spark, output_dir, "explore")
    )


def rule_summary(
    spark: SparkSession, data_dir: str, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Count the itemsets, rules, audience rules and exploratory rules."""
    return _load_rule_miner(spark, data_dir, settings).summary()


def mine_audience_rules_by_decade(
    spark: SparkSession, data_dir: str, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Mine audience rules per decade, using shared scans, to show which are stable over time."""
    miner = RuleMiner(
        load_baskets(spark, data_dir, list(QUARTILE_LABELS)), settings, by=["decade"]
    )
    return miner.audience_rules.select("decade", "antecedents", "consequent", *METRICS)


def find_rule_exceptions(
    spark: SparkSession, data_dir: str, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the films whose highest-confidence matching rule disagrees with their segment."""
    actual_item = segment_item().alias("actual_item")
    baskets = materialize(
        load_baskets(spark, data_dir).select("film_id", "items", actual_item)
    )
    return (
        RuleMiner(baskets, settings)
        .strongest_matches(baskets)
        .filter(col("consequent") != col("actual_item"))
        .select(
            "film_id", "actual_item", "antecedents", "consequent", "confidence", "lift"
        )
    )
