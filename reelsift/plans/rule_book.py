"""Build film baskets, mine association rules and derive report tables from them.

A film's *basket* contains its genres, decade, quartile labels and segment. An *audience rule* has
at least one genre in its antecedents and a single segment as its consequent. An *exploratory rule*
also has a genre in its antecedents, but no segment in its consequents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    transform,
)

from reelsift.functions.columns import deduplicate_column_names
from reelsift.functions.tags import (
    format_itemset,
    has_item_with_prefix,
    is_single_item_with_prefix,
    filter_items_by_prefix,
    strip_prefix,
)
from reelsift.operators.groups import MAX_GROUPS
from reelsift.operators.itemsets import derive_rules, mine_itemsets
from reelsift.operators.joins import join_lookup
from reelsift.operators.ordering import top_k, top_k_per_group, with_row_index
from reelsift.plans.catalogue import GENRE_PREFIX, QUARTILE_LABELS, SegmentNames
from reelsift.plans.settings import RuleSettings
from reelsift.runtime import collect_bounded, materialize

SEGMENT_PREFIX = "ClusterName_"
CONTEXT_COLUMNS = ("decade", *QUARTILE_LABELS)
METRICS = ("support", "confidence", "lift")


def segment_item() -> Column:
    """Return the basket item for a film's `segment_name`."""
    return concat(lit(SEGMENT_PREFIX), "segment_name")


def with_basket(
    films: DataFrame, context_columns: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Add a sorted `items` array built from `tags`, `segment_name` and the context columns."""
    genre_items = transform("tags", lambda tag: concat(lit(GENRE_PREFIX), tag))
    other_items = array(
        segment_item(), *[concat(lit(f"{name}_"), name) for name in context_columns]
    )
    return films.withColumn("items", sort_array(concat(genre_items, other_items)))


def describe_itemsets(itemsets: DataFrame) -> DataFrame:
    """Format itemsets as text, with their size, film count and support."""
    return itemsets.select(
        format_itemset(col("itemset")).alias("itemset"),
        size("itemset").alias("item_count"),
        col("baskets").alias("films"),
        (col("baskets") / col("total")).alias("support"),
    )


def with_matching_rules(
    baskets: DataFrame, rules: DataFrame, row_key: str, max_items: int
) -> DataFrame:
    """Join each basket to the materialized `rules` whose `conditions` it satisfies.

    A matching basket must contain the rule's first genre, so that genre serves as an equi-join key.
    """
    keyed_rules = rules.withColumn(
        "item", get(filter_items_by_prefix(col("conditions"), GENRE_PREFIX), 0)
    )
    basket_items = baskets.withColumn("item", explode("items"))
    matches = join_lookup(basket_items, keyed_rules, ["item"], row_key, how="inner")
    for index in range(max_items):
        condition = get("conditions", index)
        matches = matches.filter(
            condition.isNull() | array_contains("items", condition)
        )
    return matches.drop("item")


class RuleMiner:
    """Mines frequent itemsets and association rules once for reuse across report tables."""

    def __init__(
        self,
        baskets: DataFrame,
        settings: RuleSettings = RuleSettings(),
        by: Sequence[str] = (),
        weight: str | None = None,
    ):
        self.settings = settings
        self.itemsets = mine_itemsets(
            baskets, settings.min_support, settings.max_items, by, weight
        )
        antecedents = col("antecedents")
        consequents = col("consequents")
        has_genre = has_item_with_prefix(antecedents, GENRE_PREFIX)
        predicts_segment = is_single_item_with_prefix(consequents, SEGMENT_PREFIX)
        predicts_no_segment = ~has_item_with_prefix(consequents, SEGMENT_PREFIX)
        rule_columns = {
            "is_any_rule": settings.any_rule.are_met(),
            "is_audience_rule": has_genre
            & predicts_segment
            & settings.audience.are_met(),
            "is_exploratory": has_genre
            & predicts_no_segment
            & settings.exploratory.are_met(),
            "conditions": antecedents,
            "antecedents": format_itemset(antecedents),
            "consequents": format_itemset(consequents),
        }
        rules = derive_rules(self.itemsets, by).withColumns(rule_columns)
        self.rules = materialize(
            rules.filter("is_any_rule OR is_audience_rule OR is_exploratory")
        )

    @property
    def audience_rules(self) -> DataFrame:
        """The audience rules, whose `consequent` is a single segment item."""
        return self.rules.filter("is_audience_rule").withColumnRenamed(
            "consequents", "consequent"
        )

    def ranked_audience_rules(self) -> DataFrame:
        """Rank all audience rules by descending lift; `conditions` lists the antecedents."""
        order = [desc("lift_key"), "antecedents", "consequent"]
        return with_row_index(self.audience_rules, order).select(
            "antecedents",
            "consequent",
            col("baskets").alias("films"),
            *METRICS,
            (col("position") + 1).cast("int").alias("place"),
            "conditions",
        )

    def top_per_segment(self) -> DataFrame:
        """Return each segment's top rules by lift; `segment_place` ranks segments by max lift."""
        by_lift = desc("lift_key")
        limit = self.settings.rules_per_segment
        top_rules = top_k_per_group(
            self.audience_rules, ["consequent"], [by_lift, "antecedents"], limit
        )
        best_rules = top_rules.filter(col("place") == 1)
        segments = top_k(
            best_rules, [by_lift, "consequent"], MAX_GROUPS, "segment_place"
        )
        return top_rules.join(
            segments.select("consequent", "segment_place"), "consequent"
        ).select("consequent", "place", "segment_place", "antecedents", *METRICS)

    def exploratory(self) -> DataFrame:
        """Return the top exploratory rules by lift."""
        order = [desc("lift_key"), "antecedents", "consequents"]
        top_rules = top_k(
            self.rules.filter("is_exploratory"), order, self.settings.exploratory_rules
        )
        return top_rules.select("antecedents", "consequents", *METRICS, "place")

    def genre_mentions(self) -> DataFrame:
        """Explode audience rules to one row per genre, with unprefixed `tag` and `segment_name`."""
        genre = explode(filter_items_by_prefix(col("conditions"), GENRE_PREFIX))
        return self.audience_rules.withColumn("genre", genre).withColumns(
            {
                "tag": strip_prefix(col("genre"), GENRE_PREFIX),
                "segment_name": strip_prefix(col("consequent"), SEGMENT_PREFIX),
            }
        )

    def single_genre_lift(self, fill: float | None = 1.0) -> DataFrame:
        """Return the lift per genre and segment for rules whose only antecedent is a genre.

        Pairs without a rule default to `fill`.
        """
        single_genre_rules = self.genre_mentions().filter(size("conditions") == 1)
        cells = single_genre_rules.select("tag", "segment_name", "lift")
        return _densify_cells(cells.select("tag").distinct(), cells).select(
            "tag",
            "segment_name",
            isnotnull("lift").alias("has_rule"),
            coalesce("lift", lit(fill)).alias("lift"),
        )

    def max_genre_lift(self) -> DataFrame:
        """Return the maximum rule lift per genre and segment, or null for pairs without a rule."""
        genre_rules = self.genre_mentions()
        cells = genre_rules.groupBy("tag", "segment_name").agg(
            count("*").alias("rule_count"), F.max("lift").alias("max_lift")
        )
        max_lift_by_tag = genre_rules.groupBy("tag").agg(
            F.max("lift_key").alias("lift_key")
        )
        return (
            _densify_cells(
                with_row_index(max_lift_by_tag, [desc("lift_key"), "tag"]), cells
            )
            .fillna({"rule_count": 0})
            .select(
                *cells.columns, (col("position") + 1).cast("int").alias("tag_place")
            )
        )

    def strongest_matches(self, baskets: DataFrame) -> DataFrame:
        """Match each film to its highest-confidence audience rule, dropping unmatched films."""
        order = [desc("confidence_key"), desc("lift_key"), "antecedents", "consequent"]
        rules = materialize(with_row_index(self.audience_rules, order, name="rank"))
        conditions = rules.select("conditions", "rank")
        matches = with_matching_rules(
            baskets, conditions, "film_id", self.settings.max_items
        )
        best_matches = matches.groupBy(baskets.drop("items").columns).agg(
            F.min("rank").alias("rank")
        )
        return join_lookup(best_matches, rules, ["rank"], "film_id", how="inner")

    def summary(self) -> DataFrame:
        """Return a single row with the counts of frequent itemsets and of each rule type."""
        return self.rules.agg(
            lit(self.itemsets.count()).cast("bigint").alias("itemsets"),
            count_if("is_any_rule").alias("raw_rules"),
            count_if("is_audience_rule").alias("audience_rules"),
            count_if("is_exploratory").alias("exploratory_rules"),
        )


def _collect_segment_names(cells: DataFrame) -> list[str]:
    rows = collect_bounded(
        cells.select("segment_name").distinct(), MAX_GROUPS, "segments"
    )
    return sorted(row.segment_name for row in rows)


def _densify_cells(tags: DataFrame, cells: DataFrame) -> DataFrame:
    """Pair every tag with every segment in `cells`, then left join the cell values."""
    segment = explode(lit(_collect_segment_names(cells)).cast("array<string>"))
    return tags.withColumn("segment_name", segment).join(
        cells, ["tag", "segment_name"], "left"
    )


def build_lift_matrix(
    cells: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    segment_names: SegmentNames,
) -> DataFrame:
    """Pivot cells to one column per segment: listed segments in display order, then the rest."""
    present_names = _collect_segment_names(cells)
    listed_names = [
        name for name in segment_names.listed.values() if name in present_names
    ]
    pivot_values = list(dict.fromkeys(listed_names + present_names))
    pivoted = (
        cells.groupBy(*group_columns)
        .pivot("segment_name", pivot_values)
        .agg(F.max(value_column))
    )
    return pivoted.toDF(*deduplicate_column_names([*group_columns, *pivot_values]))
