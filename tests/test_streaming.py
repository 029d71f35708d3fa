"""Streaming jobs give the batch result, whatever the batches, their order and the stops."""

import shutil
from collections import Counter
from datetime import datetime
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelsift.plans.catalogue import Catalogue
from reelsift.plans.catalogue_sql import TAGS
from reelsift.plans.ingestion_sql import PARSED_RECORDS
from reelsift.plans.refresh_sql import IS_LATEST, MERGED_CATALOGUE
from reelsift.runtime import run_concurrently
from reelsift.sources.tables import stream_table
from reelsift.sources.versioned import AppendTable
from reelsift.streaming import feed, ingestion, results_sql, scoring, segments
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    film,
    run_sql,
    compute_scored_films,
    write_tables,
)

STREAMED_TABLES = ("film_feed", "film_records")


@pytest.fixture
def run_with_stop(spark, odd_dir, tmp_path, monkeypatch):
    """Deliver the rows in three shuffled files, and stop the job in the middle of the second."""
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    streamed = [f"{name}.parquet" for name in STREAMED_TABLES]
    shutil.copytree(odd_dir, inbox, ignore=shutil.ignore_patterns(*streamed))
    write = AppendTable.write

    def deliver(part):
        for name in streamed:
            table = pq.read_table(f"{odd_dir}/{name}")
            rows = np.random.default_rng(0).permutation(len(table))[part::3]
            (inbox / name).mkdir(exist_ok=True)
            pq.write_table(table.take(rows), inbox / name / f"{part}.parquet")

    def write_and_stop(table, rows, version):
        stored = write(table, rows, version)
        if version > 0:
            raise InterruptedError
        return stored

    def run(job):
        deliver(0)
        job(spark, str(inbox), output)
        deliver(1)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(AppendTable, "write", write_and_stop)
            job(spark, str(inbox), output)
        deliver(2)
        # What was learned at the first start must not be learned again.
        labels = inbox / "film_labels.parquet"
        pq.write_table(pq.read_table(labels).slice(0, 0), labels)
        return job(spark, str(inbox), output)

    return run


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (ingestion.stream_ingest_csv, results_sql.RECORDS_PER_FILE),
        (feed.stream_latest_films, results_sql.LATEST_FILMS),
        (feed.stream_feed_profile, results_sql.DAILY_PROFILE),
        (feed.stream_genre_itemsets, results_sql.GENRE_ITEMSETS),
        (scoring.stream_engagement_scores, results_sql.REVISION_SCORES),
        (segments.stream_assign_segments, results_sql.SEGMENT_MOVES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_a_stopped_stream_loses_and_doubles_nothing(
    run_with_stop, odd_dir, job, definition
):
    assert_same_rows(run_with_stop(job), run_sql(definition, odd_dir))


def test_each_record_lands_once_in_the_films_or_the_quarantine(
    spark, run_with_stop, odd_dir, tmp_path
):
    run_with_stop(ingestion.stream_ingest_csv)
    job = ingestion.CsvIngestion(spark, str(tmp_path / "output"))
    loaded = f"SELECT * EXCLUDE (status) FROM ({PARSED_RECORDS}) WHERE status = 'ok'"
    assert_same_rows(job.films.read(), run_sql(loaded, odd_dir))
    faulty = f"""
        SELECT film_records.*, status
        FROM film_records JOIN ({PARSED_RECORDS}) USING (record_id) WHERE status <> 'ok'"""
    assert_same_rows(job.quarantine.read(), run_sql(faulty, odd_dir))


def test_new_films_get_the_majority_of_the_training_films_in_their_leaf(
    run_with_stop, odd_dir, tmp_path
):
    found = run_with_stop(scoring.stream_classify_new_films).collect()
    nodes = pd.read_parquet(tmp_path / "output/tree/nodes").set_index("node_id")
    names = pd.read_parquet(tmp_path / "output/tree/legend").feature_names[0]

    def leaf_of(row):
        values = row | {"decade": row["release_year"] // 10 * 10}
        values |= {f"genre_{tag}": 1 for tag in row["tags"]}
        node = 1
        while pd.notna(feature := nodes.feature[node]):
            node = 2 * node + (
                values.get(names[int(feature)], 0) > nodes.threshold[node]
            )
        return node

    def complete(table):
        condition = "COLUMNS('genres|runtime_minutes|release_year|_id') IS NOT NULL"
        return run_sql(
            f"SELECT *, {TAGS} AS tags FROM {table} WHERE {condition}", odd_dir
        )

    training = complete("films JOIN film_labels USING (film_id)").to_pylist()
    segments_by_leaf = pd.Series(
        [row["segment_id"] for row in training], map(leaf_of, training)
    )
    new_films = complete(
        f"(FROM film_feed QUALIFY {IS_LATEST}) ANTI JOIN films USING (film_id)"
    )
    expected = []
    for row in new_films.to_pylist():
        shares = (
            segments_by_leaf[[leaf_of(row)]].value_counts(normalize=True).sort_index()
        )
        expected.append(
            (row["film_id"], row["revision_id"], shares.idxmax(), shares.max())
        )
    assert (
        sorted(found) == sorted(expected)
        and len({row.probability for row in found}) > 1
    )


def test_a_batch_costs_the_same_however_long_the_history_is(
    spark, odd_dir, tmp_path, monkeypatch
):
    (tmp_path / "film_feed.parquet").mkdir()
    for batch in range(40):
        moment = dict.fromkeys(
            ["revised_at", "published_at"], datetime(2026, 7, 1, 0, batch)
        )
        ids = [f"new{batch}-{number}" for number in range(9)] + ["fm7"]
        rows = [
            film(n, film_id=ids[n], revision_id=40 * n + batch, **moment)
            for n in range(10)
        ]
        path = tmp_path / f"film_feed.parquet/{batch}.parquet"
        pq.write_table(make_arrow_table("film_feed", rows), path)

    reads = Counter()
    scan = AppendTable._scan
    listing = AppendTable.versions

    def note(table, versions):
        job = Path(table.path).relative_to(tmp_path).parts[0]
        batch = len(list((tmp_path / job).glob("checkpoint/commits/[0-9]*")))
        for version in versions:
            reads[job, batch] += 1 + len(
                pq.read_table(f"{table.path}/version={version}")
            )
        return versions

    monkeypatch.setattr(
        AppendTable, "_scan", lambda table, some: scan(table, note(table, some))
    )
    monkeypatch.setattr(
        AppendTable, "versions", lambda table: note(table, listing(table))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    catalogue = Catalogue.load_with_labels(session, odd_dir)

    def check(job_type, *arguments):
        job = job_type(session, str(tmp_path / job_type.__name__), *arguments)
        query = job.start(
            stream_table(session, str(tmp_path), "film_feed", 1), availableNow=True
        )
        query.awaitTermination()
        assert len(query.recentProgress) == 40
        for progress in query.recentProgress[1:]:
            for state in progress.stateOperators:
                assert (
                    state.numRowsUpdated <= 10
                    and state.customMetrics["rocksdbGetCount"] <= 40
                )
        per_batch = [reads[job_type.__name__, batch] for batch in range(1, 40)]
        assert max(per_batch) == per_batch[0]

    plain = feed.LatestFilms, feed.FeedProfile, feed.GenreItemsets
    fitted = scoring.EngagementScores, scoring.NewFilmClassifier
    fitted += segments.SegmentTracker, segments.AdaptiveSegments
    checks = [partial(check, job) for job in plain]
    run_concurrently(
        session, *checks, *(partial(check, job, catalogue) for job in fitted)
    )


def test_adaptive_centres_average_the_present_films(run_with_stop, odd_dir):
    found = run_with_stop(segments.stream_adaptive_segments).toPandas()
    frozen = compute_scored_films(odd_dir)
    films = run_sql(MERGED_CATALOGUE, odd_dir).to_pandas()
    films = films.dropna(subset=["genres", "runtime_minutes"])

    def percentile(column):
        known = np.sort(frozen[column])
        values = films[column]
        passed = known.searchsorted(values, "left") + known.searchsorted(
            values, "right"
        )
        return np.minimum((passed + 1) / 2 / len(known), 1)

    rating = percentile("average_rating")
    votes = percentile("num_votes")
    points = pd.DataFrame(
        {
            "average_rating": films.average_rating,
            "log_votes": np.log1p(films.num_votes),
            "love_score": rating * votes,
            "cult_factor": rating - votes,
        }
    )
    low = frozen[points.columns].min()
    high = frozen[points.columns].max()
    assert (found.films.sum(), found.initial_films.sum()) == (len(films), len(frozen))
    overall = np.average(np.stack(found.centre), axis=0, weights=found.films)
    np.testing.assert_allclose(overall, ((points - low) / (high - low)).mean())
    assert found.segment_name.nunique() == 4 and (found.drift > 0).all()
    assert found.segment_name[np.stack(found.centre)[:, 2].argmax()] == "Mass Favorites"


def test_a_large_catalogue_does_not_enter_the_state_film_by_film(spark, tmp_path):
    moment = dict.fromkeys(["revised_at", "published_at"], datetime(2026, 7, 1))
    withdrawn = [film(n, revision_id=n, genres=None, **moment) for n in range(500)]
    folder = write_tables(
        tmp_path, films=list(map(film, range(17_000))), film_feed=withdrawn
    )
    job = segments.AdaptiveSegments(
        spark, f"{folder}/output", Catalogue.load(spark, folder)
    )
    query = job.start(stream_table(spark, folder, "film_feed"), availableNow=True)
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated < 17_000 / 2
    assert sum(row.films for row in job.result().collect()) == 16_500


def test_films_with_equal_genres_leave_the_state_as_one_change(
    spark, tmp_path, monkeypatch
):
    def store(job, changes, batch_id):
        sizes.append(changes.count())
        plain_store(job, changes, batch_id)

    sizes, plain_store = [], feed.GenreItemsets.store
    monkeypatch.setattr("reelsift.streaming.revisions.STATE_BUCKETS", 4)
    monkeypatch.setattr(feed.GenreItemsets, "store", store)
    moment = dict.fromkeys(["revised_at", "published_at"], datetime(2026, 7, 1))
    first = [film(n, revision_id=n, **moment) for n in range(400)]
    retagged = [
        film(n, revision_id=400 + n, genres="War", **moment) for n in range(100)
    ]
    found = feed.stream_genre_itemsets(
        spark, write_tables(tmp_path, film_feed=first + retagged)
    )
    assert sorted(found.collect()) == [("Drama", 1, 300, 0.75), ("War", 1, 100, 0.25)]
    assert sum(sizes) == 4 * 2
