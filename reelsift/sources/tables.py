"""Schemas and readers for the input tables, each stored at `<data_dir>/<name>.parquet`."""

import re

from pyspark.sql import DataFrame, SparkSession

FILM_COLUMNS = {
    "film_id": "string",
    "title": "string",
    "original_title": "string",
    "release_year": "int",
    "runtime_minutes": "double",
    "genres": "string",
    "average_rating": "double",
    "num_votes": "bigint",
    "film_url": "string",
}
# The catalogue only includes films with a release year and a rating.
REQUIRED_FILM_COLUMNS = ("film_id", "release_year", "average_rating", "num_votes")

SCHEMAS = {
    "films": ", ".join(
        f"{name} {data_type}" for name, data_type in FILM_COLUMNS.items()
    ),
    "film_labels": "film_id string, segment_id bigint",
    "segment_names": "segment_id bigint, segment_name string, display_order int",
    "film_records": "record_id bigint, file_name string, record_text string",
    "film_feed": (
        "revision_id bigint, film_id string, title string, release_year int, "
        "runtime_minutes double, genres string, average_rating double, num_votes bigint, "
        "revised_at timestamp_ntz, published_at timestamp_ntz"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as a single Parquet file or a directory of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream that picks up every Parquet file added to its directory."""
    # Use a glob because it can also match a single file; a literal path must be a directory.
    escaped_dir = re.sub(r"([\[\]{}*?\\])", r"\\\1", data_dir)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{escaped_dir}/{{{name}.parquet}}")
    )
