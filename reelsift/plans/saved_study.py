"""Persist the study fitted on the catalogue, and score new films using only the saved state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, col, lit

from reelsift.functions.columns import all_not_null
from reelsift.operators.encoding import MinMaxScaling, QuartileBins
from reelsift.operators.kmeans import centre_of, nearest_centre
from reelsift.plans.catalogue import (
    ENGAGEMENT_COLUMNS,
    ESSENTIAL_COLUMNS,
    QUARTILE_LABELS,
    Catalogue,
    SegmentNames,
    with_derived_columns,
    with_quartile_labels,
)
from reelsift.plans.ingestion import loaded_films, parse_film_records
from reelsift.plans.segmentation import Segmentation
from reelsift.plans.settings import SegmentSettings
from reelsift.plans.yardstick import Yardstick
from reelsift.runtime import (
    create_local_table,
    materialize,
    resolve_output_dir,
    run_concurrently,
    spread,
)
from reelsift.sources.files import is_complete, write_table
from reelsift.sources.tables import read_table

_FIT_SCHEMA = (
    "edges map<string, array<double>>, ranges map<string, array<double>>, tags array<string>, "
    "names array<string>, centres array<array<double>>"
)


class SavedStudy:
    """A catalogue's saved distributions, quartile edges, tags, scaling ranges and named centres."""

    def __init__(self, spark: SparkSession, study_dir: str):
        path = f"{study_dir}/fit"
        fit = (
            is_complete(spark, path)
            and spark.read.schema(_FIT_SCHEMA).parquet(path).first()
        )
        if not fit:
            raise FileNotFoundError(
                f"There is no completely saved study in {study_dir}."
            )
        self._yardstick = Yardstick(spark, f"{study_dir}/yardstick")
        self._bins = QuartileBins(fit.edges)
        self._tags = fit.tags
        self._centres = fit.centres
        self._scaling = MinMaxScaling(
            {name: fit.ranges[name] for name in ENGAGEMENT_COLUMNS}
        )
        self._names = SegmentNames(dict(enumerate(fit.names)))

    @classmethod
    def fit(
        cls,
        catalogue: Catalogue,
        study_dir: str,
        settings: SegmentSettings = SegmentSettings(),
    ) -> "SavedStudy":
        """Preprocess and segment the clean films, overwriting the study saved in `study_dir`."""
        spark = catalogue.fit("ranking", "quartiles", "vocabulary").raw.sparkSession
        # An empty fit table marks the study as incomplete while its artifacts are overwritten.
        write_table(create_local_table(spark, [], _FIT_SCHEMA), f"{study_dir}/fit")
        scored = materialize(catalogue.scored().select(*ENGAGEMENT_COLUMNS))
        scaling = MinMaxScaling.fit(scored, ENGAGEMENT_COLUMNS)
        segmentation, _ = run_concurrently(
            spark,
            lambda: Segmentation.discover(
                scored.withColumn("point", scaling.point()), settings
            ),
            lambda: Yardstick.save(catalogue, f"{study_dir}/yardstick"),
        )
        centres = segmentation.fit.centres.tolist()
        names = list(map(segmentation.names.of, range(len(centres))))
        fit = (
            catalogue.quartiles.edges,
            scaling.ranges,
            catalogue.vocabulary,
            names,
            centres,
        )
        write_table(create_local_table(spark, [fit], _FIT_SCHEMA), f"{study_dir}/fit")
        return cls(spark, study_dir)

    def place(self, films: DataFrame, key: str) -> DataFrame:
        """Add scores, quartile labels, `known_tags`, `point`, `segment_name` and its `centre`.

        Films are scored independently and the saved study is not modified. `films` is read twice,
        and `key` is any column that uniquely identifies its rows.
        """
        scored = with_derived_columns(self._yardstick.score(films, key))
        labelled = with_quartile_labels(scored, self._bins)
        scaled = labelled.withColumn("point", self._scaling.point())
        nearest = nearest_centre("point", dict(enumerate(self._centres)))
        return scaled.withColumn("segment_id", nearest["id"]).withColumns(
            {
                "known_tags": array_intersect(
                    "tags", lit(self._tags).cast("array<string>")
                ),
                "segment_name": self._names.report_name(),
                "centre": centre_of(col("segment_id"), self._centres),
            }
        )


def apply_saved_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the fitted catalogue as `study`, then use it to score and segment the exported films.

    Writes and returns `placed_films`, with one row per valid, complete record.
    """
    base_dir = resolve_output_dir(spark, output_dir, "saved-study")

    def load_complete_records() -> DataFrame:
        parsed = parse_film_records(spread(read_table(spark, data_dir, "film_records")))
        films = loaded_films(parsed).drop(
            "file_name", "title", "original_title", "film_url"
        )
        return materialize(films.filter(all_not_null(ESSENTIAL_COLUMNS)))

    study, records = run_concurrently(
        spark,
        lambda: SavedStudy.fit(Catalogue.load(spark, data_dir), f"{base_dir}/study"),
        load_complete_records,
    )
    assignments = study.place(records, "record_id").select(
        *["record_id", "film_id", "love_score", "cult_factor", *QUARTILE_LABELS],
        *["known_tags", "point", "segment_name", "centre"],
    )
    return write_table(assignments, f"{base_dir}/placed_films")
