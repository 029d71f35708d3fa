"""Profile and audit the raw catalogue before processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, size

from reelsift.operators.distribution import Ranking, value_distribution
from reelsift.operators.profiling import describe_table
from reelsift.operators.sketches import distinct_estimates
from reelsift.plans.catalogue import RANKED_COLUMNS, with_derived_columns
from reelsift.runtime import resolve_output_dir, run_concurrently
from reelsift.sources.files import write_csv_report
from reelsift.sources.tables import read_table

PREVIEW_FILMS = 3
PREVIEW_GENRES = 10
NEARLY_UNIQUE_RATIO = 0.9


def inspect_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the raw catalogue: one row per column with its type, null count and range.

    Also writes the first films by ID as `preview`, and the first genre lists as `genre_preview`.
    """
    report_dir = resolve_output_dir(spark, output_dir, "inspect")
    films = read_table(spark, data_dir, "films")
    film_preview = films.orderBy("film_id").limit(PREVIEW_FILMS)
    genre_preview = (
        films.select("film_id", "genres").orderBy("film_id").limit(PREVIEW_GENRES)
    )
    run_concurrently(
        spark,
        lambda: write_csv_report(film_preview, f"{report_dir}/preview", ["film_id"]),
        lambda: write_csv_report(
            genre_preview, f"{report_dir}/genre_preview", ["film_id"]
        ),
    )
    return describe_table(films)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per decade that cleaning drops (by reason), keeps, or keeps without tags."""
    missing_genres = isnull("genres")
    missing_runtime = isnull("runtime_minutes")
    is_dropped = missing_genres | missing_runtime
    return (
        with_derived_columns(read_table(spark, data_dir, "films"))
        .groupBy("decade")
        .agg(
            count("*").alias("films"),
            count_if(missing_genres).alias("missing_genres"),
            count_if(missing_runtime).alias("missing_runtime"),
            count_if(is_dropped).alias("dropped"),
            count_if(~is_dropped).alias("kept"),
            count_if(~is_dropped & (size("tags") == 0)).alias("kept_without_tags"),
        )
    )


def percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw film's exact, tie-averaged percentile rank by rating, votes and runtime."""
    films = read_table(spark, data_dir, "films")
    output_prefixes = {**RANKED_COLUMNS, "runtime_minutes": "runtime"}
    ranking = Ranking(value_distribution(films, list(output_prefixes)))
    ranked = ranking.attach(films, "film_id", output_prefixes)
    return ranked.select("film_id", "rating_pct", "votes_pct", "runtime_pct")


def approximate_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate raw column cardinalities and flag nearly unique columns as unsuitable features."""
    estimates = distinct_estimates(read_table(spark, data_dir, "films"))
    non_null_count = col("filled")
    is_nearly_unique = (non_null_count > 0) & (
        col("distinct_estimate") >= NEARLY_UNIQUE_RATIO * non_null_count
    )
    return estimates.withColumn("nearly_unique", is_nearly_unique)
