"""Tests for ranks, quantiles, encoders, itemsets and joins, including large-table code paths."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, desc, greatest, lit

from reelsift import runtime
from reelsift.operators import encoding, joins, ordering, quantiles
from reelsift.operators.distribution import (
    Ranking,
    build_cumulative_distribution,
    medians,
    value_distribution,
)
from reelsift.operators.itemsets import derive_rules, mine_itemsets
from reelsift.operators.sequences import merge_sequence_summaries, summarize_sequence
from reelsift.operators.sketches import with_estimated_percentiles
from reelsift.runtime import TooManyValuesError, create_local_table


@pytest.fixture(params=["small", "large"])
def table_size(request, monkeypatch):
    """Run with both table sizes; 'large' disables the broadcast and single-slice code paths."""
    if request.param == "large":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "SHARD_ROWS", 50)
        monkeypatch.setattr(ordering, "SLICE_ROWS", 0)
        monkeypatch.setattr(runtime, "PINNED_ROWS", 0)


@pytest.fixture(scope="module")
def skewed():
    """Return data where a third of the rows share one value and some values and groups are null."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"id": range(900), "x": rng.normal(size=900).round(2)})
    pdf["group"] = pd.array(rng.choice([1, 1, 1, 2, None], 900), dtype="Int64")
    pdf.loc[::3, "x"] = 0.5
    pdf.loc[::50, "x"] = None
    return pdf


def test_row_index_follows_sort_order_within_each_group(spark, skewed, table_size):
    df = spark.createDataFrame(pa.table(skewed))
    actual = ordering.with_row_index(df, [desc("x"), "id"], ["group"], size="size")
    actual = actual.toPandas().set_index("id").sort_index()
    ordered = skewed.sort_values(["x", "id"], ascending=[False, True])
    ordered = ordered.groupby("group", dropna=False)
    assert actual["position"].tolist() == ordered.cumcount().sort_index().tolist()
    assert actual["size"].tolist() == ordered.id.transform("size").sort_index().tolist()


def test_percentile_ranks_match_pandas(spark, skewed, table_size):
    df = spark.createDataFrame(pa.table(skewed))
    ranked_df = Ranking(value_distribution(df, ["x"])).attach(df, "id", {"x": "x"})
    np.testing.assert_allclose(
        ranked_df.orderBy("id").toPandas().x_pct, skewed.x.rank(pct=True)
    )


def test_grouped_medians_match_pandas(spark, skewed, table_size):
    counts = skewed.dropna(subset="x").rename(columns={"x": "value"}).assign(ties=1)
    actual = medians(
        build_cumulative_distribution(
            spark.createDataFrame(pa.table(counts)), ["group"]
        ),
        ["group"],
    )
    expected = skewed.groupby("group", dropna=False).x.median()
    np.testing.assert_allclose(
        actual.toPandas().sort_values("group")["median"], expected
    )


def test_quantiles_are_exact_for_closely_spaced_values(spark, skewed, monkeypatch):
    monkeypatch.setattr(quantiles, "_PARTS_PER_BUCKET", 8)
    pdf = skewed.dropna(subset="group").assign(close=lambda rows: 2.0**52 + rows.id**2)
    probabilities = [0, 0.1, 0.5, 0.75, 1]
    df = spark.createDataFrame(pa.table(pdf))
    actual = quantiles.exact_quantiles(df, ["x", "close"], probabilities, ["group"])
    assert len(actual) == 4
    for (group, column), values in actual.items():
        expected = pdf[column][pdf.group == group].quantile(probabilities)
        np.testing.assert_allclose(values, expected, rtol=1e-15)


def test_hot_key_is_sharded_evenly(spark):
    df = spark.range(3000).withColumn("key", greatest("id", lit(1000)))
    salted_df, lookup_df = joins.shard_hot_keys(
        df, df.select("key").distinct(), ["key"], "id", 100
    )
    assert (
        salted_df.groupBy("key", joins.SHARD).count().agg(F.max("count")).first()[0]
        < 150
    )
    assert salted_df.join(lookup_df, ["key", joins.SHARD]).count() == 3000


def test_hot_keys_beyond_broadcast_limit_are_sharded(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    df = spark.range(3000).withColumn("key", col("id") % 6)
    salted_df, lookup_df = joins.shard_hot_keys(
        df, df.select("key").distinct(), ["key"], "id", 100
    )
    assert (
        salted_df.groupBy("key", joins.SHARD).count().agg(F.max("count")).first()[0]
        < 150
    )
    assert salted_df.join(lookup_df, ["key", joins.SHARD]).count() == 3000


def test_broadcast_size_check_accounts_for_string_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2 * 2**20)
    short_df, long_df = (
        spark.range(25_000).select(lit("x" * n).alias("text")) for n in (10, 100)
    )
    assert joins.fits_broadcast(short_df, 25_000) and not joins.fits_broadcast(
        long_df, 25_000
    )


def test_changes_are_counted_across_slices(spark):
    values = np.random.default_rng(1).integers(0, 3, 500).tolist()
    slices = [(1, offset, values[offset : offset + 7]) for offset in range(0, 500, 7)]
    df = create_local_table(spark, slices, "g int, at int, v array<int>")
    change_count = int(np.count_nonzero(np.diff(values)))
    actual = merge_sequence_summaries(
        df.select("g", "at", *summarize_sequence(col("v"))), ["g"], ["at"]
    ).collect()
    assert actual == [(1, 500, values[0], values[-1], change_count)]


def test_quartile_bins_are_right_closed(spark):
    df = create_local_table(spark, zip([1, 2, 2, 3, 4, 5, 6, 7, 8, None]), "x int")
    bins = encoding.QuartileBins.fit(df, ["x"])
    assert bins.edges == {"x": (1, 2, 4, 6, 8)}
    actual = [row[0] for row in df.select(bins.assign("x", range(4))).collect()]
    assert actual == [0, 0, 0, 1, 1, 2, 2, 3, 3, None]


def test_duplicate_bin_edges_are_rejected(spark):
    df = create_local_table(spark, zip([1, 1, 1, 1, 2]), "x int")
    with pytest.raises(encoding.DuplicateBinEdgesError, match="edges of x coincide"):
        encoding.QuartileBins.fit(df, ["x"]).require_distinct_edges()


def test_labels_are_encoded_alphabetically(spark):
    df = create_local_table(
        spark, zip(["Few", "Some", "Many", "Massive", None]), "votes string"
    )
    assert [row[0] for row in encoding.label_encode(df, ["votes"]).collect()] == [
        0,
        3,
        1,
        2,
        None,
    ]


def test_multi_hot_spans_multiple_bitmasks_and_is_case_sensitive(spark):
    vocabulary = ["A", "a", *map(str, range(140))]
    tags = ["a", "60", "61", "139", "unknown"]
    df = create_local_table(spark, [(tags,)], "tags array<string>")
    flags = (
        encoding.multi_hot(df, "tags", vocabulary, "t_").drop("tags").first().asDict()
    )
    assert len(flags) == len(vocabulary)
    assert [name for name in flags if flags[name]] == ["t_a,2", "t_60", "t_61", "t_139"]


def test_oversized_vocabulary_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_LEVELS", 2)
    with pytest.raises(TooManyValuesError):
        encoding.tag_vocabulary(spark.range(1), lit(["a", "b", "c"]))


def test_estimated_percentiles_are_accurate_with_many_ties(spark):
    values = np.random.default_rng(2).pareto(1, 60_000).round(3)
    values[::3] = 1.0
    pdf = pd.DataFrame({"x": np.sort(values)})
    actual = with_estimated_percentiles(
        spark.createDataFrame(pdf), {"x": "x"}
    ).toPandas()
    assert (actual.x_pct - pdf.x.rank(pct=True)).abs().max() < 0.001
    assert actual.x_pct.is_monotonic_increasing and actual.x_pct.between(0, 1).all()
    assert (actual.groupby("x").x_pct.nunique() == 1).all()


def test_itemsets_match_brute_force_counts(spark, table_size):
    rng = np.random.default_rng(3)
    baskets = [[item for item in "abcdefg" if rng.random() < 0.45] for _ in range(200)]
    counts = Counter(
        subset
        for items in baskets
        for size in (1, 2, 3)
        for subset in combinations(items, size)
    )
    actual = mine_itemsets(
        create_local_table(spark, zip(baskets), "items array<string>"), 0.1, 3
    )
    expected = {subset: count for subset, count in counts.items() if count >= 20}
    assert {tuple(row.itemset): row.baskets for row in actual.collect()} == expected


def test_min_support_is_inclusive_and_itemset_length_is_capped(spark):
    baskets = create_local_table(
        spark, [(list("abcde"), 7), ([], 93)], "items array<string>, n bigint"
    )
    itemsets = mine_itemsets(baskets, 0.07, 4, weight="n")
    assert Counter(len(row.itemset) for row in itemsets.collect()) == {
        1: 5,
        2: 10,
        3: 10,
        4: 5,
    }
    assert derive_rules(itemsets).count() == 10 * 2 + 10 * 6 + 5 * 14


def test_rule_metrics(spark):
    counts = [(["a", "c"], 1122), (["a"], 1070), (["c"], 3362), ([], 10_691)]
    baskets = create_local_table(spark, counts, "items array<string>, n bigint")
    rules = derive_rules(mine_itemsets(baskets, 0.05, 2, weight="n"))
    rule = rules.where(array_contains("antecedents", "a")).first()
    actual = rule.support, rule.confidence, rule.lift
    assert actual == pytest.approx((0.069067, 0.511861, 1.854413), abs=1e-6)
