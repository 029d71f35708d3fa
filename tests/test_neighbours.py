"""Compare the k-nearest-neighbour join and the oversampler with brute-force results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array_repeat, col, length, lit, spark_partition_id

from reelsift.operators import dense_neighbours
from reelsift.plans.features import load_examples
from reelsift.plans.similarity import SIMILARITY_COLUMNS, approximate_neighbours
from reelsift.plans.training_sets import oversample_segments
from tests.helpers import make_examples, compute_scored_films, squared_distances


@pytest.fixture(scope="module")
def points():
    """Return grid points with many tied distances and a few outliers; a third are identical."""
    rng = np.random.default_rng(0)
    points = np.column_stack([rng.integers(0, 25, (1500, 2)), rng.random(1500) < 0.1])
    points[::3] = points[0]
    points[1::200] *= 1000
    return points.astype(float)


def assert_exact_neighbours(neighbours_df, points, candidate_mask, k=5):
    distances = np.where(candidate_mask, squared_distances(points, points), np.inf)
    rows = neighbours_df.select("key", "neighbours.key").collect()
    assert sorted(key for key, _ in rows) == list(range(len(points)))
    for key, neighbour_keys in rows:
        nearest = np.argsort(distances[key], kind="stable")[:k]
        assert neighbour_keys == [
            other for other in nearest if np.isfinite(distances[key, other])
        ]


def test_blocked_neighbour_join_matches_brute_force(spark, points, monkeypatch):
    monkeypatch.setattr(dense_neighbours, "BLOCK_ROWS", 150)
    monkeypatch.setattr(dense_neighbours, "POINT_BLOCKS_PER_TASK", 3)
    df = make_examples(spark, points, np.zeros(len(points), int)).rows
    df = df.withColumn("features", col("features").cast("array<float>"))
    neighbours_df = dense_neighbours.dense_neighbours(df, df, 5, exclude_self=True)
    assert_exact_neighbours(neighbours_df, points, ~np.eye(len(points), dtype=bool))


def compute_film_distances(films):
    features = films[SIMILARITY_COLUMNS]
    genres = films.genres.map(lambda text: ",".join(map(str.strip, text.split(","))))
    scaled = (features - features.min()) / (features.max() - features.min())
    vectors = scaled.join(genres.str.get_dummies(","))
    return pd.DataFrame(
        np.sqrt(squared_distances(vectors, vectors)), films.index, films.index
    )


def test_similar_films_are_five_nearest_neighbours(spark, odd_dir):
    films = compute_scored_films(odd_dir)
    distances = compute_film_distances(films)
    actual = approximate_neighbours(spark, odd_dir).toPandas().sort_values("place")
    assert set(actual.film_id) == set(films.index)
    for film_id, rows in actual.groupby("film_id"):
        candidates = distances.loc[
            film_id, films.segment_id.notna() & (films.index != film_id)
        ]
        np.testing.assert_allclose(rows.distance, candidates.nsmallest(5), atol=1e-12)
        np.testing.assert_allclose(
            rows.distance, candidates[rows.neighbour_id], atol=1e-12
        )
        assert rows.sort_values(["distance", "neighbour_id"]).place.tolist() == [
            1,
            2,
            3,
            4,
            5,
        ]


def test_oversampling_interpolates_between_neighbours_in_same_segment(
    spark, odd_dir, tmp_path
):
    originals = load_examples(spark, odd_dir).rows.toPandas().set_index("key")
    samples = oversample_segments(spark, odd_dir, str(tmp_path)).toPandas()
    sizes = originals.label.value_counts()
    for segment, size in sizes.items():
        sample_numbers = sorted(samples.sample_no[samples.segment_id == segment])
        assert sample_numbers == (
            list(range(1, sizes.max() - size + 1)) if size > 1 else []
        )

    for sample in samples.itertuples():
        base, neighbour = np.stack(
            originals.features[[sample.base_film_id, sample.neighbour_film_id]]
        )
        candidates = originals.features[originals.label == sample.segment_id].drop(
            sample.base_film_id
        )
        distances = pd.Series(
            squared_distances([base], np.stack(candidates))[0], candidates.index
        )
        assert distances[sample.neighbour_film_id] <= distances.nsmallest(5).max() * (
            1 + 1e-12
        )
        assert 0 <= sample.weight < 1
        np.testing.assert_allclose(
            sample.features, base + sample.weight * (neighbour - base)
        )

    balanced = pd.read_parquet(tmp_path / "balanced")
    assert sorted(balanced.film_id[~balanced.synthetic]) == sorted(originals.index)
    assert balanced.synthetic.sum() == len(samples) and balanced.film_id.is_unique


def test_each_partition_receives_queries_once_and_points_in_bounded_blocks(
    spark, monkeypatch
):
    def spy_map_partitions(pairs_df, *args):
        sizes_df = pairs_df.select(
            spark_partition_id(), length("asked"), length("block")
        )
        captured.extend(sizes_df.toDF("task", "asked", "held").collect())
        return original_map_partitions(pairs_df, *args)

    captured = []
    original_map_partitions = dense_neighbours.map_partitions
    monkeypatch.setattr(dense_neighbours, "map_partitions", spy_map_partitions)
    features = array_repeat(col("id").cast("float"), 64)
    df = (
        spark.range(30_000)
        .select("id", lit(0), features)
        .toDF("key", "label", "features")
    )
    result = dense_neighbours.dense_neighbours(df.where("key = 7"), df, 3).first()
    assert [neighbour.key for neighbour in result.neighbours] == [7, 6, 8]
    assert max(pair.held for pair in captured) < 3 * 2**20
    assert [pair.task for pair in captured if pair.asked] == sorted(
        {pair.task for pair in captured}
    )
