"""Score incoming revisions with models fitted on the catalogue before the stream started."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, when

from reelsift.functions.columns import all_not_null
from reelsift.operators.trees import Trees, grow_trees
from reelsift.plans.catalogue import (
    ESSENTIAL_COLUMNS,
    RANKED_COLUMNS,
    Catalogue,
    with_derived_columns,
    with_genre_flags,
)
from reelsift.plans.features import (
    FeatureTable,
    rename_to_film_columns,
    content_features,
    feature_vector,
    extract_vocabulary,
)
from reelsift.plans.refresh import REVISION_VALUE_COLUMNS
from reelsift.plans.tree_reports import CONTENT_TREE
from reelsift.plans.yardstick import Yardstick
from reelsift.runtime import resolve_output_dir
from reelsift.sources.tables import stream_table
from reelsift.sources.versioned import AppendTable, UpsertTable
from reelsift.streaming.job import StreamJob
from reelsift.streaming.revisions import latest, seed_with_catalogue

_CONTENT_COLUMNS = [*ESSENTIAL_COLUMNS, "release_year"]


class EngagementScores(StreamJob):
    """Appends each complete revision's engagement scores to the `scores` table exactly once."""

    def __init__(self, spark: SparkSession, folder: str, catalogue: Catalogue):
        super().__init__(spark, folder)
        self.yardstick = Yardstick.frozen(catalogue, f"{folder}/yardstick")
        self.scores = AppendTable(
            spark,
            f"{folder}/scores",
            "revision_id bigint, film_id string, rating_pct double, votes_pct double, "
            "love_score double, cult_factor double",
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        complete_df = stream_df.filter(
            all_not_null([*ESSENTIAL_COLUMNS, *RANKED_COLUMNS])
        )
        revisions_df = complete_df.select("revision_id", "film_id", *RANKED_COLUMNS)
        return revisions_df.dropDuplicates(["revision_id"])

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self.scores.write(self.yardstick.score(changes_df, "revision_id"), batch_id)

    def result(self) -> DataFrame:
        return self.scores.read()


class NewFilmClassifier(StreamJob):
    """Upserts the predicted audience of each film not in the catalogue into `predictions`.

    The content-based decision tree is trained on the first run only and always loaded from storage.
    """

    def __init__(self, spark: SparkSession, folder: str, catalogue: Catalogue):
        super().__init__(spark, folder)
        self.known_films = catalogue.raw.select("film_id")
        if Trees.load(spark, f"{folder}/tree") is None:
            training_examples = FeatureTable.of_content(catalogue).examples()
            grow_trees(training_examples, [CONTENT_TREE]).save(f"{folder}/tree")
        self.tree = Trees.load(spark, f"{folder}/tree")
        schema = "film_id string, revision_id bigint, predicted_id bigint, probability double"
        self.predictions = UpsertTable(
            spark, f"{folder}/predictions", schema, ["film_id"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        is_known = bool_or(isnull("revision_id")).alias("is_known")
        return (
            seed_with_catalogue(
                stream_df, self.known_films, f"{self.folder}/known_films"
            )
            .groupBy("film_id")
            .agg(
                latest("revision_id", *REVISION_VALUE_COLUMNS).alias("latest"), is_known
            )
            .filter(~col("is_known"))
            .select("film_id", "latest.*")
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        vocabulary = extract_vocabulary(self.tree.feature_names)
        features = feature_vector(content_features(vocabulary))
        features_df = with_genre_flags(
            with_derived_columns(changes_df), vocabulary
        ).select(
            col("film_id").alias("key"),
            "revision_id",
            when(all_not_null(_CONTENT_COLUMNS), features).alias("features"),
            lit(0).alias("tree"),
        )
        predictions_df = self.tree.predict(features_df.filter(isnotnull("features")))
        # An incomplete revision gets a null prediction, a tombstone for the film's previous one.
        tombstones_df = features_df.filter(isnull("features"))
        upserts_df = predictions_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.predictions.write(rename_to_film_columns(upserts_df), batch_id)

    def result(self) -> DataFrame:
        return self.predictions.read().dropna(subset=["predicted_id"])


def stream_engagement_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute love score and cult factor for incoming revisions against a catalogue snapshot."""
    folder = resolve_output_dir(spark, output_dir, "stream-scores")
    job = EngagementScores(spark, folder, Catalogue.load(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "film_feed"))


def stream_classify_new_films(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the audience of new films from content features alone, before ratings stabilize."""
    folder = resolve_output_dir(spark, output_dir, "stream-classify")
    job = NewFilmClassifier(spark, folder, Catalogue.load_with_labels(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "film_feed"))
