"""Merge the revision feed into the catalogue and report the resulting changes.

A revision is a full snapshot of a film's values. It is *valid* if it has a year, rating and votes.
The latest valid revision per film is selected by revision time, regardless of publication time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from reelsift.functions.columns import all_not_null
from reelsift.operators.ordering import latest_per_key
from reelsift.plans.catalogue import (
    ESSENTIAL_COLUMNS,
    QUARTILE_COLUMNS,
    QUARTILE_LABELS,
    Catalogue,
)
from reelsift.plans.segmentation import Segmentation, engagement_points
from reelsift.runtime import materialize, resolve_output_dir, run_concurrently
from reelsift.sources.tables import (
    FILM_COLUMNS,
    REQUIRED_FILM_COLUMNS,
    SCHEMAS,
    read_table,
)
from reelsift.sources.versioned import AppendTable, UpsertTable

REVISION_VALUE_COLUMNS = [
    "release_year",
    "runtime_minutes",
    "genres",
    "average_rating",
    "num_votes",
]
REVISION_ORDER = ["revised_at", "revision_id"]
NO_LABEL = "none"


def filter_valid_revisions(feed: DataFrame) -> DataFrame:
    """Return the revisions with no nulls in the required columns."""
    return feed.filter(all_not_null(REQUIRED_FILM_COLUMNS))


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per film. Even skewed keys shuffle only one row per task."""
    return latest_per_key(revisions, ["film_id"], REVISION_ORDER)


def default_revision_columns() -> dict[str, Column]:
    """Return null revision columns for original catalogue rows, which any revision supersedes."""
    null_value = lit(None)
    return {
        "revised_at": null_value.cast("timestamp_ntz"),
        "revision_id": null_value.cast("bigint"),
    }


def with_stored_row(revisions: DataFrame, stored_films: DataFrame) -> DataFrame:
    """Join each film's current row as a `stored` struct; flag newer revisions with `is_newer`."""
    stored_rows = stored_films.select(
        "film_id", struct(*stored_films.columns).alias("stored")
    )
    stored_order = struct(*[f"stored.{name}" for name in REVISION_ORDER])
    is_newer = isnull("stored.revision_id") | (struct(*REVISION_ORDER) > stored_order)
    return revisions.join(stored_rows, "film_id", "left").withColumn(
        "is_newer", is_newer
    )


class StoredCatalogue:
    """A persisted copy of the catalogue that feeds are merged into, with one version per merge."""

    def __init__(self, spark: SparkSession, catalogue_dir: str):
        schema = f"{SCHEMAS['films']}, revision_id bigint, outcome string, revised_at timestamp_ntz"
        self.films = UpsertTable(
            spark, f"{catalogue_dir}/films", schema, key=["film_id"]
        )
        self.quarantine = AppendTable(
            spark, f"{catalogue_dir}/quarantine", SCHEMAS["film_feed"]
        )

    def create_from(self, films: DataFrame) -> None:
        """Write the initial version if it does not already exist."""
        self.films.write(
            films.withColumns(default_revision_columns() | {"outcome": lit("kept")}),
            version=0,
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert the latest valid revisions and quarantine invalid ones. Replays are a no-op."""
        invalid = feed.filter(~all_not_null(REQUIRED_FILM_COLUMNS)).distinct()
        to_quarantine = invalid.join(self.quarantine.read(), "revision_id", "left_anti")

        stored_films = self.films.read(needed_by=feed)
        latest = with_stored_row(
            get_latest_revisions(filter_valid_revisions(feed)), stored_films
        )
        is_original_film = col("stored.outcome") != "inserted"
        changes = latest.filter("is_newer").select(
            *feed.columns,
            "stored.original_title",
            "stored.film_url",
            when(is_original_film, "updated").otherwise("inserted").alias("outcome"),
        )
        run_concurrently(
            feed.sparkSession,
            lambda: self.quarantine.add(to_quarantine),
            lambda: self.films.add(changes),
        )
        self.films.compact()

    def read(self) -> DataFrame:
        """Return the current films with their source revision ID and merge outcome."""
        return self.films.read().select(*FILM_COLUMNS, "revision_id", "outcome")


def merge_feed_into_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late, duplicate and corrected revisions into the stored catalogue and return it.

    The merge is idempotent, and an interrupted merge leaves the previous version intact.
    """
    catalogue = StoredCatalogue(
        spark, resolve_output_dir(spark, output_dir, "catalogue")
    )
    catalogue.create_from(read_table(spark, data_dir, "films"))
    catalogue.merge(read_table(spark, data_dir, "film_feed"))
    return catalogue.read()


def _join_old_and_new_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every film in the refreshed catalogue with its `old` and `new` values as structs."""
    values = struct(*REVISION_VALUE_COLUMNS)
    films = read_table(spark, data_dir, "films").select("film_id", values.alias("old"))
    latest = get_latest_revisions(
        filter_valid_revisions(read_table(spark, data_dir, "film_feed"))
    )
    joined = films.join(
        latest.select("film_id", values.alias("new")), "film_id", "full"
    )
    return materialize(joined.withColumn("new", coalesce("new", "old")))


def quartile_moves_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the quartiles after merging the feed, and count the films per old and new label.

    A film that is missing or dropped by cleaning in a snapshot is labelled 'none' in that snapshot.
    """
    films = _join_old_and_new_values(spark, data_dir)

    def build_label_columns(snapshot: str) -> list[Column]:
        bins = Catalogue(films.select(f"{snapshot}.*")).quartiles
        is_clean = all_not_null([f"{snapshot}.{name}" for name in ESSENTIAL_COLUMNS])
        return [
            when(is_clean, bins.assign(column, labels, col(snapshot)[column]))
            .otherwise(NO_LABEL)
            .alias(f"{snapshot}_label")
            for column, labels in QUARTILE_LABELS.values()
        ]

    old, new = run_concurrently(
        spark, lambda: build_label_columns("old"), lambda: build_label_columns("new")
    )
    column_names = [lit(column).alias("column_name") for column in QUARTILE_COLUMNS]
    transitions = films.select(inline(array(*map(struct, column_names, old, new))))
    return transitions.groupBy(transitions.columns).agg(count("*").alias("films"))


def segment_moves_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster films before and after merging the feed and return their old and new segments."""
    films = _join_old_and_new_values(spark, data_dir)

    def assign_segments(snapshot: str) -> DataFrame:
        points = engagement_points(
            Catalogue(films.select("film_id", f"{snapshot}.*")), "film_id"
        )
        segmented = Segmentation.discover(points).assign(points)
        return segmented.select(
            "film_id", col("segment_name").alias(f"{snapshot}_name")
        )

    old, new = run_concurrently(
        spark, lambda: assign_segments("old"), lambda: assign_segments("new")
    )
    return (
        films.join(old, "film_id", "left")
        .join(new, "film_id", "left")
        .select(
            "film_id",
            isnotnull("old_name").alias("was_clean"),
            isnotnull("new_name").alias("is_clean"),
            "old_name",
            "new_name",
        )
    )
