"""Track audience segments over the revision stream, using fixed or adaptive cluster centres."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_set,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from reelsift.functions.columns import all_not_null
from reelsift.operators.blocks import to_block
from reelsift.operators.centres import Assignment, settle_on_grid
from reelsift.operators.encoding import MinMaxScaling
from reelsift.operators.kmeans import nearest_centre
from reelsift.operators.sequences import merge_sequence_summaries, summarize_sequence
from reelsift.plans.catalogue import (
    ENGAGEMENT_COLUMNS,
    ESSENTIAL_COLUMNS,
    RANKED_COLUMNS,
    Catalogue,
    with_derived_columns,
)
from reelsift.plans.refresh import REVISION_ORDER, filter_valid_revisions
from reelsift.plans.segmentation import (
    AUDIENCES,
    Segmentation,
    audiences_of_centres,
    mean_points,
)
from reelsift.plans.yardstick import Yardstick
from reelsift.runtime import materialize, resolve_output_dir
from reelsift.sources.tables import stream_table
from reelsift.sources.versioned import SnapshotTable, UpsertTable
from reelsift.streaming.job import StreamJob
from reelsift.streaming.revisions import (
    revision_time,
    seed_with_catalogue,
    to_changelog,
)

PLACEMENT_COLUMNS = ["average_rating", "log_votes"]
# Bins per axis of the grid that aggregates films by rating percentile and votes percentile.
GRID_STEPS = 128
_MICROS_PER_MINUTE = 60 * 10**6
_HISTORY_SPAN_SCHEMA = "rows bigint, first bigint, last bigint, changes bigint"


class _PersistedMinMaxRanges:
    """Min-max scaling ranges that are fitted once and then loaded from storage."""

    def __init__(self, spark: SparkSession, path: str, columns: list[str]):
        self._table = SnapshotTable(
            spark, path, "column_name string, low double, high double"
        )
        self._columns = columns

    def fit(self, films_df: DataFrame) -> MinMaxScaling:
        ranges = MinMaxScaling.fit(films_df, self._columns).ranges
        self._table.write_rows(
            [(column, *ranges[column]) for column in ranges], version=0
        )
        return self.load()

    def load(self) -> MinMaxScaling:
        ranges = {
            column: (low, high) for column, low, high in self._table.read().collect()
        }
        return MinMaxScaling({column: ranges[column] for column in self._columns})


class SegmentTracker(StreamJob):
    """Assigns each revision to the nearest labelled segment and counts transitions per film.

    A late revision can fall anywhere in a film's history, so histories are stored in one-minute
    windows, which also spreads hot keys across tasks. A batch recomputes only the affected rows of
    `minutes`, and `result` merges the windows per film and writes them to the `films` table.
    """

    def __init__(self, spark: SparkSession, folder: str, catalogue: Catalogue):
        super().__init__(spark, folder)
        ranges = _PersistedMinMaxRanges(spark, f"{folder}/ranges", PLACEMENT_COLUMNS)
        centres = SnapshotTable(
            spark, f"{folder}/centres", "segment_id bigint, centre array<double>"
        )
        if not centres.versions():
            points_df = catalogue.labelled.withColumn(
                "point", ranges.fit(catalogue.clean).point()
            )
            centres.write_rows(
                mean_points(points_df, len(PLACEMENT_COLUMNS)).items(), version=0
            )
        self.scaling = ranges.load()
        self.centres = dict(centres.read().collect())

        film_schema = f"film_id string, {_HISTORY_SPAN_SCHEMA}"
        self.films = SnapshotTable(spark, f"{folder}/films", film_schema)
        self.minutes = UpsertTable(
            spark,
            f"{folder}/minutes",
            f"{film_schema}, minute bigint",
            ["film_id", "minute"],
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        assignment = struct(*REVISION_ORDER, "segment_id")
        return (
            with_derived_columns(stream_df.filter(all_not_null(RANKED_COLUMNS)))
            .withColumn("point", self.scaling.point())
            .withColumn("segment_id", nearest_centre("point", self.centres)["id"])
            .groupBy(
                "film_id", floor(revision_time() / _MICROS_PER_MINUTE).alias("minute")
            )
            .agg(sort_array(collect_set(assignment))["segment_id"].alias("segments"))
            .select(*self.minutes.key, *summarize_sequence(col("segments")))
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        if self.centres:
            self.minutes.write(changes_df, batch_id)

    def result(self) -> DataFrame:
        if versions := self.minutes.versions():
            films_df = merge_sequence_summaries(
                self.minutes.read(), ["film_id"], ["minute"]
            )
            self.films.write(films_df, versions[-1])
        output_columns = (
            "film_id",
            "revisions",
            "first_segment_id",
            "last_segment_id",
            "moves",
        )
        return self.films.read().toDF(*output_columns)


class AdaptiveSegments(StreamJob):
    """Online k-means in which a revision replaces its film's previous point.

    The `cells` table aggregates current film values into a bounded grid, with the catalogue as
    version 0. A batch moves each revised film from its old cell to its new one, so films have equal
    weight however often they are revised. K-means then warm-starts from the previous centres and
    runs on the cells until each centre is the mean of its members. Ranks and scaling stay fixed.
    """

    def __init__(self, spark: SparkSession, folder: str, catalogue: Catalogue):
        super().__init__(spark, folder)
        self._first_values = catalogue.clean.select("film_id", *RANKED_COLUMNS)
        self.yardstick = Yardstick.frozen(catalogue, f"{folder}/yardstick")
        self.cells = SnapshotTable(
            spark,
            f"{folder}/cells",
            "cell array<bigint>, films bigint, total array<double>",
        )
        self.centres = SnapshotTable(
            spark,
            f"{folder}/centres",
            "cluster bigint, segment_id bigint, segment_name string, films bigint, "
            "centre array<double>",
        )
        ranges = _PersistedMinMaxRanges(spark, f"{folder}/ranges", ENGAGEMENT_COLUMNS)
        if not self.centres.versions():
            columns = (
                "rating_pct",
                "votes_pct",
                *ENGAGEMENT_COLUMNS,
                lit(1).alias("sign"),
            )
            scored_df = materialize(catalogue.scored().select(*columns))
            points_df = scored_df.withColumn("point", ranges.fit(scored_df).point())
            self._advance(
                points_df, Segmentation.discover(points_df).fit.centres, version=0
            )
        self.scaling = ranges.load()

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # If a required column becomes null, retract the film's old values and insert nothing.
        is_complete = all_not_null(ESSENTIAL_COLUMNS)
        masked_columns = {name: when(is_complete, col(name)) for name in RANKED_COLUMNS}
        valid_df = filter_valid_revisions(stream_df).withColumns(masked_columns)
        seeded_df = seed_with_catalogue(
            valid_df, self._first_values, f"{self.folder}/first_values"
        )
        return to_changelog(seeded_df, list(RANKED_COLUMNS)).dropna()

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        clusters = sorted(self.centres.read_version(batch_id).collect())
        keyed_df = changes_df.withColumn("row", monotonically_increasing_id())
        df = self.yardstick.score(keyed_df, "row").withColumn(
            "log_votes", log1p("num_votes")
        )
        centres = np.array([cluster.centre for cluster in clusters])
        self._advance(
            df.withColumn("point", self.scaling.point()), centres, batch_id + 1
        )

    def _advance(self, points_df: DataFrame, centres: np.ndarray, version: int) -> None:
        """Apply the signed points to the grid, update the centres, and write both as `version`."""
        cells_df = self.cells.write(self._cells_with(points_df, version), version)
        rows = []
        if len(centres):
            centres, sizes = _run_lloyd_iterations(cells_df, centres)
            audiences = audiences_of_centres(centres)
            rows = [
                (
                    cluster,
                    audiences[cluster],
                    AUDIENCES.of(audiences[cluster]),
                    int(size),
                    centre,
                )
                for cluster, (size, centre) in enumerate(zip(sizes, centres.tolist()))
            ]
        self.centres.write_rows(rows, version)

    def _cells_with(self, points_df: DataFrame, version: int) -> DataFrame:
        cell = array(
            *[ceil(col(name) * GRID_STEPS) for name in ("rating_pct", "votes_pct")]
        )
        delta_df = points_df.select(
            cell, "sign", transform("point", lambda x: x * col("sign"))
        )
        total = array(
            *[F.sum(col("total")[axis]) for axis in range(len(ENGAGEMENT_COLUMNS))]
        )
        return (
            self.cells.read_version(version - 1)
            .union(delta_df)
            .groupBy("cell")
            .agg(F.sum("films").alias("films"), total.alias("total"))
            .filter("films > 0")
        )

    def result(self) -> DataFrame:
        initial_df = self.centres.read_version(0).select(
            "cluster", col("films").alias("initial_films"), col("centre").alias("start")
        )
        squared_diffs = zip_with("centre", "start", lambda x, y: (x - y) ** 2)
        drift = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return (
            self.centres.read()
            .join(initial_df, "cluster")
            .withColumn("drift", drift)
            .select(
                "segment_id",
                "segment_name",
                "centre",
                "films",
                "initial_films",
                "drift",
            )
        )


def _run_lloyd_iterations(
    cells_df: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on at most `GRID_STEPS**2` cells; return centres and cluster sizes."""
    table = cells_df.coalesce(1).sortWithinPartitions("cell").toArrow()
    if not len(table):
        return centres, np.zeros(len(centres))
    block = to_block(table)
    grid = {
        "point": block["total"] / block["films"][:, None],
        "weight": block["films"] * 1.0,
    }
    centres = settle_on_grid(grid, centres)
    assignment = Assignment.of(grid["point"], centres, grid["weight"])
    return assignment.move(centres, refill_empty=False)[0], assignment.sizes


def stream_assign_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign incoming revisions to the nearest segment and track each film's transitions."""
    folder = resolve_output_dir(spark, output_dir, "stream-segments")
    job = SegmentTracker(spark, folder, Catalogue.load_with_labels(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "film_feed"))


def stream_adaptive_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the four audience centres and their labels without a full refit.

    Returns each audience's centre, current and initial size, and drift from its initial centre.
    """
    folder = resolve_output_dir(spark, output_dir, "stream-adaptive")
    job = AdaptiveSegments(spark, folder, Catalogue.load(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "film_feed"))
