"""Test source mixing: target allocation, shard quotas and the mixed output."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from reelsift.llm import jobs
from reelsift.llm.mixing import (
    Mix,
    MixSettings,
    permute,
    shard_quota,
    allocate_by_weight,
)
from reelsift.runtime import create_local_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, source string, text string"


def test_redistributes_allocation_above_source_capacity():
    assert allocate_by_weight(Fraction(100), [1, 2, 3, 0], [300, 33, 6, 50]) == [
        61,
        33,
        6,
        0,
    ]
    assert allocate_by_weight(Fraction(100), [1, 3], [0, 30]) == [0, 30]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_each_key_produces_a_valid_permutation(size):
    first, second = (
        permute(np.arange(size), *np.full((size, 2), [size, key]).T) for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or (first != second).any()


@pytest.mark.parametrize("shards", [1, 2, 7, 64])
def test_splits_quotas_exactly_across_balanced_shards(shards):
    quotas = np.array([500, 0, 3, 77])
    offsets, counts = np.stack(
        [shard_quota(quotas, shards, n, seed=1) for n in range(shards)], 1
    )
    assert (counts.sum(axis=0) == quotas).all() and np.ptp(counts.sum(axis=1)) <= 1
    assert (offsets == counts.cumsum(axis=0) - counts).all()


def test_shard_quota_has_hypergeometric_mean_and_variance():
    draws = [
        shard_quota(np.array([300, 700]), 5, 3, seed)[1][0] for seed in range(2_000)
    ]
    assert np.mean(draws) == pytest.approx(60, abs=0.5)
    assert np.var(draws) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


@pytest.mark.parametrize("tables", ["data_dir", "odd_corpus"])
def test_every_source_is_within_half_a_document_of_its_target(spark, request, tables):
    corpus_dir = request.getfixturevalue(tables)
    docs = pd.read_parquet(f"{corpus_dir}/documents.parquet").set_index("doc_id")
    result = (
        jobs.source_mix(spark, corpus_dir)
        .toPandas()
        .set_index("doc_id")
        .loc[docs.index]
    )
    assert (
        result["size"] == docs.text.fillna("").str.count(r"[^\x20\x09-\x0D]+")
    ).all()
    assert (result.taken <= 3 * result["size"]).all()

    by_source = result.groupby(docs.source, dropna=False)
    sizes = by_source["size"].sum().to_numpy()
    targets = by_source.target.first().to_numpy()
    weights = np.resize([1, 2, 3], len(sizes))
    assert (by_source.source_size.first() == sizes).all()
    assert targets.sum() == pytest.approx(sizes.sum())
    assert targets == pytest.approx(
        np.minimum(3 * sizes, weights * (targets / weights).max())
    )
    assert (abs(by_source.taken.sum() - targets) <= by_source["size"].max() / 2).all()


def test_shards_are_balanced_mixed_shuffled_and_deterministic(spark):
    rng = random.Random(0)
    rows = [
        (n, "hot" if n % 4 else "rare", generate_text(rng, 10)) for n in range(2_000)
    ]
    docs = with_conflicting_columns(create_local_table(spark, rows, SCHEMA))

    def run_mix(df, seed):
        settings = MixSettings(block_words=20, shard_words=4_000, seed=seed)
        return Mix(df, {"hot": 1, "rare": 1}, settings).documents("dealt_to").toPandas()

    result = run_mix(docs, seed=0)
    assert list(result.columns) == [
        "doc_id",
        "source",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "dealt_to",
    ]
    assert result.dealt_to.tolist() == np.repeat(range(5), 400).tolist()
    assert (
        (result.source == "rare")
        .groupby(result.dealt_to)
        .mean()
        .between(0.4, 0.6)
        .all()
    )
    assert 0.4 < (result.source != result.source.shift()).mean() < 0.6
    counts = result.groupby(["source", "doc_id"]).size()
    assert (
        counts["rare"].tolist() == [2] * 500 and counts["hot"].tolist() == [1] * 1_000
    )
    assert result.equals(run_mix(docs.repartition(5), seed=0))
    assert set(result.doc_id) != set(run_mix(docs, seed=1).doc_id)


def test_mix_handles_duplicate_rows_and_nulls(spark):
    rows = [
        *[(1, "a", "x y")] * 2,
        (1, "a", "z z"),
        (None, None, "u v w"),
        (2, "a", None),
    ]
    docs = create_local_table(spark, [*rows, (3, "unweighted", "p q r")], SCHEMA)
    mix = Mix(docs, {"a": 1, None: 1})
    assert sorted(mix.documents().toPandas().text) == [
        "u v w",
        "u v w",
        "x y",
        "x y",
        "z z",
    ]
    assert sorted(mix.usage().toPandas().taken) == [0, 0, 2, 2, 2, 6]


def test_skewed_duplicate_rows_meet_target_and_spread_across_shards(spark):
    rows = [(7, "hot", "x y")] * 900 + [(n, "rare", "u v") for n in range(300)]
    settings = MixSettings(block_words=4, shard_words=600)
    mix = Mix(create_local_table(spark, rows, SCHEMA), {"hot": 1, "rare": 1}, settings)
    assert mix.usage().toPandas().groupby("source").taken.sum().tolist() == [
        1_200,
        1_200,
    ]
    result = mix.documents("shard").toPandas()
    assert result.shard.value_counts().tolist() == [300] * 4
    assert (
        (result.source == "hot").groupby(result.shard).mean().between(0.35, 0.65).all()
    )


def test_preserves_rows_that_differ_only_in_extra_columns(spark):
    rows = [
        (1, "a", "x", *extras)
        for extras in [("p", None), ("p", None), (None, "p"), ("", "")]
    ]
    docs = create_local_table(spark, rows, f"{SCHEMA}, copy string, note string")
    result = Mix(docs.selectExpr("*", "map(1, note) AS tags"), {"a": 1}).documents()
    assert Counter(result.drop("tags").collect()) == Counter(rows)
