"""Tests for k-means and the jobs that use it against a NumPy reference implementation."""

from operator import add

import numpy as np
import pytest

from reelsift.operators import blocks
from reelsift.plans import segment_validation
from reelsift.plans.refresh import segment_moves_after_refresh
from reelsift.plans.refresh_sql import MERGED_CATALOGUE
from reelsift.runtime import BATCH_BYTES, BATCH_SETTING, create_local_table, materialize
from tests.helpers import (
    measure_batch_bytes,
    film,
    run_sql,
    compute_scored_films,
    squared_distances,
    write_tables,
)


def fit_reference_kmeans(points, centroids, tolerance=0.0):
    for iteration in range(1, 301):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        members = [points[assignments == index] for index in range(len(centroids))]
        updated = np.array(
            [m.mean(axis=0) if len(m) else c for m, c in zip(members, centroids)]
        )
        centroids, shift = updated, ((updated - centroids) ** 2).sum()
        if shift <= tolerance:
            return centroids, iteration
    return centroids, 300


def compute_best_sse(points, k, n_init=25):
    rng = np.random.default_rng(k)
    fits = (
        fit_reference_kmeans(points, rng.choice(points, k, replace=False))[0]
        for _ in range(n_init)
    )
    return min(
        squared_distances(points, centroids).min(axis=1).sum() for centroids in fits
    )


def create_point_table(spark, points):
    return materialize(
        create_local_table(spark, zip(points.tolist()), "point array<double>")
    )


def test_tree_aggregation_merges_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    with blocks.cached_blocks(
        blocks.pack_partitions(spark.range(7, numPartitions=9))
    ) as packed:
        assert packed.aggregate(lambda block: block["id"].sum(), add) == 21


@pytest.fixture
def four_corners(tmp_path):
    """Write films in four tight rating/vote clusters, with editor labels based only on rating."""
    films = [
        film(i, average_rating=3.0 + 5 * (i % 2), num_votes=1000 ** (1 + i % 4 // 2))
        for i in range(80)
    ]
    labels = [{"film_id": f"fm{i}", "segment_id": i % 2} for i in range(40)]
    return write_tables(tmp_path, films=films, film_labels=labels)


def test_elbow_method_finds_true_cluster_count(spark, four_corners):
    suggested_df = segment_validation.suggest_segment_count(spark, four_corners).where(
        "suggested"
    )
    assert suggested_df.select("k", "explained_share").collect() == [(4, 1.0)]


def test_editor_labels_are_broken_down_by_audience(spark, four_corners):
    assert sorted(
        segment_validation.audiences_by_editor_label(spark, four_corners).collect()
    ) == [
        (0, "Cluster 0", "Forgotten Films", 10, 0.5),
        (0, "Cluster 0", "Mainstream Popcorn", 10, 0.5),
        (1, "Cluster 1", "Cult Darlings", 10, 0.5),
        (1, "Cluster 1", "Mass Favorites", 10, 0.5),
    ]


def test_segment_moves_cover_refreshed_catalogue(spark, odd_dir):
    moves = segment_moves_after_refresh(spark, odd_dir).toPandas().set_index("film_id")
    refreshed = run_sql(MERGED_CATALOGUE, odd_dir).to_pandas().set_index("film_id")
    assert sorted(moves.index) == sorted(refreshed.index)
    assert set(moves.index[moves.was_clean]) == set(compute_scored_films(odd_dir).index)
    clean_films = refreshed.dropna(subset=["genres", "runtime_minutes"]).join(moves)
    assert set(moves.index[moves.is_clean]) == set(clean_films.index)
    assert (
        clean_films.groupby(["average_rating", "num_votes"]).new_name.nunique() == 1
    ).all()


def test_segments_are_unchanged_without_revisions(spark, tmp_path):
    input_dir = write_tables(tmp_path, films=list(map(film, range(200))))
    moves = segment_moves_after_refresh(spark, input_dir).toPandas()
    assert moves.old_name.nunique() == 4 and (moves.old_name == moves.new_name).all()


def test_large_partition_is_packed_into_small_blocks(spark):
    points = spark.range(400_000, numPartitions=1).selectExpr(
        "array_repeat(double(id), 4) point"
    )
    with blocks.cached_blocks(blocks.pack_partitions(points)) as packed:
        block_sizes = packed.aggregate(
            lambda block: [block["point"].nbytes], list.__add__
        )
    assert sum(block_sizes) == 400_000 * 4 * 8 and max(block_sizes) < 4 * 2**20


@pytest.fixture
def batch_limits(spark, monkeypatch):
    """Record the batch byte limits in effect during calls to ``Blocks.aggregate``."""

    def spy_aggregate(packed, summarize, merge):
        limits.add(spark.conf.get(BATCH_SETTING, None))
        return original_aggregate(packed, summarize, merge)

    limits = set()
    original_aggregate = blocks.Blocks.aggregate
    monkeypatch.setattr(blocks.Blocks, "aggregate", spy_aggregate)
    return limits


def test_suggest_segment_count_uses_small_batches(spark, four_corners, batch_limits):
    segment_validation.suggest_segment_count(spark, four_corners)
    assert batch_limits == {str(BATCH_BYTES)}


def test_large_partition_blocks_are_read_in_small_batches(spark):
    points = spark.range(600_000, numPartitions=1).selectExpr(
        "array_repeat(double(id), 4) point"
    )
    with blocks.cached_blocks(blocks.pack_partitions(points)) as packed:
        batch_sizes = measure_batch_bytes(packed.table)
    assert sum(batch_sizes) > 600_000 * 4 * 8 and max(batch_sizes) < 5 * 2**20


def test_audience_job_uses_small_batches_and_unsets_limit_afterwards(
    spark, four_corners, batch_limits
):
    segment_validation.audiences_by_editor_label(spark, four_corners)
    assert (
        batch_limits == {str(BATCH_BYTES)}
        and spark.conf.get(BATCH_SETTING, None) is None
    )


@pytest.fixture
def large_batches(spark):
    """Set a large batch size limit on the session for the duration of the test."""
    spark.conf.set(BATCH_SETTING, "256MB")
    yield
    spark.conf.unset(BATCH_SETTING)


def test_blocks_are_read_in_small_batches_despite_large_session_limit(
    spark, large_batches
):
    points = spark.range(600_000, numPartitions=1).selectExpr(
        "array_repeat(double(id), 4) point"
    )
    with blocks.cached_blocks(blocks.pack_partitions(points)) as packed:
        batch_sizes = measure_batch_bytes(packed.table)
    assert sum(batch_sizes) > 600_000 * 4 * 8 and max(batch_sizes) < 5 * 2**20


def test_audience_job_uses_small_batches_and_restores_large_session_limit(
    spark, four_corners, batch_limits, large_batches
):
    segment_validation.audiences_by_editor_label(spark, four_corners)
    assert (
        batch_limits == {str(BATCH_BYTES)} and spark.conf.get(BATCH_SETTING) == "256MB"
    )
