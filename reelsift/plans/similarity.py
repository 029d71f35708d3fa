"""Nearest-neighbour search and classification jobs over labelled items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    forall,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from reelsift.operators.classifiers import NeighbourVote
from reelsift.operators.classifiers.neighbour_vote import with_majority_label
from reelsift.operators.dense_neighbours import dense_neighbours
from reelsift.operators.encoding import MinMaxScaling
from reelsift.operators.neighbours import nearest_neighbours
from reelsift.plans.catalogue import Catalogue, with_genre_flags
from reelsift.plans.features import FeatureTable, rename_to_film_columns, genre_features
from reelsift.sources.tables import read_table

NEIGHBOURS = 5
SIMILARITY_COLUMNS = ["average_rating", "log_votes", "release_year", "runtime_minutes"]
EMBEDDING_SIZE = 64


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unlabelled film's segment by majority vote of its five nearest labelled films."""
    table = FeatureTable.load(spark, data_dir)
    unlabelled = table.rows.filter(col("label").isNull()).drop("label")
    predictions = unlabelled.transform(NeighbourVote(NEIGHBOURS).fit(table.examples()))
    return (
        rename_to_film_columns(predictions)
        .select(
            "film_id",
            col("neighbours.key").alias("neighbour_ids"),
            "predicted_id",
            "votes",
        )
        .filter(size("neighbour_ids") > 0)
    )


def approximate_neighbours(
    spark: SparkSession, data_dir: str, exact_share: float = 1.0
) -> DataFrame:
    """Find each clean film's five nearest labelled films by scaled numeric and genre features.

    At least `exact_share` of the films (all by default) get exact neighbours. A lower share, such
    as 0.95, skips the most expensive searches: films with genre lists so rare that most of the
    catalogue is roughly equidistant. These get approximate neighbours from nearby cells.
    """
    catalogue = Catalogue.load_with_labels(spark, data_dir)
    scaled = MinMaxScaling.fit(catalogue.clean, SIMILARITY_COLUMNS).columns()
    features = dict(zip(SIMILARITY_COLUMNS, scaled)) | genre_features(
        catalogue.vocabulary
    )
    rows = FeatureTable.of(
        with_genre_flags(catalogue.films, catalogue.vocabulary), features
    ).rows
    labelled = rows.dropna(subset=["label"])
    neighbours = nearest_neighbours(
        rows.drop("label"),
        labelled,
        NEIGHBOURS,
        exclude_self=True,
        exact_share=exact_share,
    )

    def to_euclidean(neighbour: Column) -> Column:
        distance = sqrt(neighbour["squared_distance"])
        return struct(distance.alias("distance"), neighbour["key"].alias("key"))

    # Sort after taking the square root, since distinct squared distances can round to the same root.
    ranked = sort_array(transform("neighbours", to_euclidean))
    return neighbours.select(
        "key", posexplode(ranked).alias("index", "neighbour")
    ).select(
        col("key").alias("film_id"),
        (col("index") + 1).alias("place"),
        col("neighbour.key").alias("neighbour_id"),
        "neighbour.distance",
    )


def embedding_knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each complete, finite embedding by leave-one-out 5-NN over labelled embeddings."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter((size("embedding") == EMBEDDING_SIZE) & is_finite)
        .select("vec_id", "label", "embedding")
        .toDF("key", "label", "features")
    )
    labelled = vectors.dropna(subset=["label"])
    neighbours = dense_neighbours(
        vectors, labelled, NEIGHBOURS, decimals=9, exclude_self=True
    )
    return with_majority_label(neighbours).select(
        col("key").alias("vec_id"),
        "label",
        col("neighbours.key").alias("neighbour_ids"),
        col("prediction").alias("predicted_label"),
        "votes",
    )
