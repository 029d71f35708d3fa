"""Check invariants of jobs whose output depends on a random seed, a sketch or a trained model."""

import numpy as np
import pandas as pd
import pytest
from reelsift.plans import (
    inspection,
    training_sets,
)
from reelsift.plans.catalogue_sql import FEATURES
from tests.helpers import (
    run_sql,
    compute_scored_films,
)


def load_labelled_features(data_dir):
    """Return a pandas DataFrame with one column per feature, indexed by segment ID."""
    long_df = run_sql(f"WITH {FEATURES} FROM examples", data_dir).to_pandas()
    wide_df = long_df.pivot(
        index=["segment_id", "film_id"], columns="feature", values="value"
    )
    return wide_df.droplevel("film_id")


def weighted_gini_impurity(segments):
    return len(segments) - (segments.value_counts() ** 2).sum() / max(len(segments), 1)


def test_approximate_distinct_counts_are_within_tolerance(spark, odd_dir):
    films = pd.read_parquet(f"{odd_dir}/films.parquet")
    for row in inspection.approximate_distinct_counts(spark, odd_dir).collect():
        column = films[row.column_name]
        assert row.filled == column.count()
        assert row.distinct_estimate == pytest.approx(column.nunique(), rel=0.02)
        assert row.nearly_unique == (row.column_name == "film_id")


def test_stratified_holdout_is_random_and_meets_segment_quotas(spark, data_dir):
    split = (
        training_sets.stratified_holdout(spark, data_dir)
        .toPandas()
        .sort_values("film_id")
    )
    is_test = split.usage == "test"
    assert len(split) == compute_scored_films(data_dir).segment_id.count()
    assert is_test.sum() == np.ceil(len(split) / 5)
    assert (
        is_test.groupby(split.segment_id).transform("sum") == split.segment_test_films
    ).all()
    assert abs(np.corrcoef(is_test, np.arange(len(split)))[0, 1]) < 0.1


def test_folds_are_contiguous_and_shuffling_preserves_fold_sizes(spark, odd_dir):
    folds = (
        training_sets.stratified_folds(spark, odd_dir).toPandas().sort_values("film_id")
    )
    for _, films in folds.groupby("segment_id"):
        expected = [
            fold
            for fold, rows in enumerate(np.array_split(films.index, 5))
            for _ in rows
        ]
        assert films.fold.tolist() == sorted(films.shuffled_fold) == expected
    assert (folds.fold == folds.shuffled_fold).mean() < 0.35
