"""Validate a segmentation's cluster count, stability and agreement with editor labels."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from reelsift.functions.numeric import ratio_or_zero
from reelsift.operators.kmeans import (
    centre_of,
    fit_kmeans,
    nearest_centre,
    squared_distance,
)
from reelsift.operators.ordering import with_row_index
from reelsift.operators.sampling import FOLDS
from reelsift.plans.catalogue import ENGAGEMENT_COLUMNS, Catalogue, SegmentNames
from reelsift.plans.segmentation import (
    AUDIENCES,
    ELBOW_KS,
    Segmentation,
    engagement_points,
)
from reelsift.runtime import (
    create_local_table,
    materialize,
    resolve_output_dir,
    run_concurrently,
)
from reelsift.sources.files import write_csv_report


def compute_elbow_depths(sse: Mapping[int, float]) -> dict[int, float]:
    """Return how far each k's SSE lies below the straight line from the smallest to the largest k.

    Depths are normalized by the total drop in SSE, and the greatest depth marks the elbow.
    """
    min_k, max_k = min(sse), max(sse)
    total_drop = sse[min_k] - sse[max_k]
    if not total_drop:
        return dict.fromkeys(sse, 0.0)
    return {
        k: (sse[min_k] - sse[k]) / total_drop - (k - min_k) / (max_k - min_k)
        for k in sse
    }


def suggest_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the number of segments automatically using the elbow method.

    Returns one row per k with its explained variance ratio; one row is flagged as `suggested`.
    """
    points = engagement_points(Catalogue.load(spark, data_dir))
    sse_by_k = {k: fit.sse for k, fit in fit_kmeans(points, "point", ELBOW_KS).items()}
    depths = compute_elbow_depths(sse_by_k)
    total_sse = sse_by_k[1]
    elbow_k = max(depths, key=depths.get)
    return create_local_table(
        spark,
        [
            (
                k,
                sse,
                1 - sse / total_sse if total_sse else None,
                depths[k],
                k == elbow_k,
            )
            for k, sse in sse_by_k.items()
        ],
        "k int, sse double, explained_share double, elbow_depth double, suggested boolean",
    )


def with_silhouette(films: DataFrame) -> DataFrame:
    """Add each film's exact squared-distance `silhouette` and nearest other segment, `rival_name`.

    The mean squared distance from a point to a segment equals the squared distance to its centroid
    plus its variance, which avoids pairwise comparisons between films.
    """
    axes = [col("point")[axis] for axis in range(len(ENGAGEMENT_COLUMNS))]
    moments = count("*"), array(*map(avg, axes)), sum(map(var_pop, axes))
    segments = films.groupBy("segment_name").agg(*moments).collect()

    def build_distance_struct(segment: Row) -> Column:
        name, size, mean, variance = segment
        return struct(squared_distance("point", mean) + variance, lit(name), lit(size))

    distances = array(*map(build_distance_struct, segments))
    distances = distances.cast(
        "array<struct<distance: double, name: string, size: bigint>>"
    )
    assigned = array_min(
        F.filter(distances, lambda x: x["name"] == col("segment_name"))
    )
    nearest_other = array_min(
        F.filter(distances, lambda x: x["name"] != col("segment_name"))
    )
    # Exclude the film's zero distance to itself from the intra-cluster mean.
    intra_dist = try_divide(col("own.distance") * col("own.size"), col("own.size") - 1)
    inter_dist = col("rival.distance")
    return films.withColumns({"own": assigned, "rival": nearest_other}).select(
        *films.columns,
        col("rival.name").alias("rival_name"),
        ratio_or_zero(inter_dist - intra_dist, greatest(intra_dist, inter_dist)).alias(
            "silhouette"
        ),
    )


def validate_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each film's silhouette and cross-validate its audience assignment.

    Films are split into five folds, and each fold is reassigned by a model fit on the other four.
    Also writes `stability`: the mean silhouette and share unchanged, per audience and overall.
    """
    points = engagement_points(Catalogue.load(spark, data_dir), "film_id")
    fold_col = (col("position") % FOLDS).cast("int").alias("fold")
    points = with_row_index(points, ["film_id"]).select("film_id", "point", fold_col)
    training_sets = [
        points,
        *(points.filter(col("fold") != fold) for fold in range(FOLDS)),
    ]
    fit_actions = (partial(Segmentation.discover, films) for films in training_sets)
    full_model, *fold_models = run_concurrently(spark, *fit_actions)

    def predict(model: Segmentation) -> Column:
        nearest = nearest_centre("point", dict(enumerate(model.fit.centres)))["id"]
        return struct(
            nearest.alias("id"), centre_of(nearest, model.fit.centres).alias("centre")
        )

    by_fold = (
        when(col("fold") == i, predict(model)) for i, model in enumerate(fold_models)
    )
    scored = with_silhouette(full_model.assign(points)).withColumn(
        "holdout", coalesce(*by_fold)
    )
    result = materialize(
        scored.select(
            *["film_id", "segment_name", "rival_name", "silhouette", "fold"],
            AUDIENCES.report_name("holdout.id").alias("holdout_name"),
            col("holdout.centre").alias("holdout_centre"),
        )
    )
    is_stable = col("holdout_name").eqNullSafe(col("segment_name")).cast("int")
    stability = result.rollup("segment_name").agg(
        count("*").alias("films"),
        avg("silhouette").alias("silhouette_mean"),
        avg(is_stable).alias("kept_share"),
    )
    path = f"{resolve_output_dir(spark, output_dir, 'validate')}/stability"
    write_csv_report(stability.fillna({"segment_name": "all"}), path, ["segment_name"])
    return result


def audiences_by_editor_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each editor label's films over the four discovered audiences.

    An evenly distributed label is not explained by engagement, so classifiers will miss it.
    """
    points = engagement_points(
        Catalogue.load_with_labels(spark, data_dir), "segment_id"
    )
    points = points.withColumnRenamed("segment_id", "label_id")
    label_total = F.sum("films").over(Window.partitionBy("label_id"))
    return (
        Segmentation.discover(points)
        .assign(points.filter(isnotnull("label_id")))
        .groupBy("label_id", col("segment_name").alias("audience"))
        .agg(count("*").alias("films"))
        .select(
            "label_id",
            SegmentNames.load(spark, data_dir)
            .report_name("label_id")
            .alias("label_name"),
            "audience",
            "films",
            (col("films") / label_total).alias("share_of_label"),
        )
    )
