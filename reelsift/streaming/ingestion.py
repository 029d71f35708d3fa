"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.plans.ingestion import (
    loaded_films,
    parse_film_records,
    quarantined_records,
)
from reelsift.runtime import resolve_output_dir
from reelsift.sources.records import FAULTS, OK, SKIPPED
from reelsift.sources.tables import SCHEMAS, stream_table
from reelsift.sources.versioned import AppendTable
from reelsift.streaming.job import StreamJob


class CsvIngestion(StreamJob):
    """Appends valid records to `films` and invalid records to `quarantine`, exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.films = AppendTable(
            spark,
            f"{folder}/films",
            f"record_id bigint, file_name string, {SCHEMAS['films']}",
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{SCHEMAS['film_records']}, status string"
        )
        self.tallies = AppendTable(
            spark, f"{folder}/tallies", "file_name string, status string, count bigint"
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return parse_film_records(stream_df)

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self.films.write(loaded_films(changes_df), batch_id)
        self.quarantine.write(quarantined_records(changes_df), batch_id)
        self.tallies.write(changes_df.groupBy("file_name", "status").count(), batch_id)

    def result(self) -> DataFrame:
        return (
            self.tallies.read()
            .groupBy("file_name")
            .pivot("status", [SKIPPED, *FAULTS, OK])
            .sum("count")
            .fillna(0)
            .withColumnRenamed(OK, "loaded")
        )


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all available records and return each file's record counts by status."""
    job = CsvIngestion(spark, resolve_output_dir(spark, output_dir, "stream-ingest"))
    return job.catch_up(stream_table(spark, data_dir, "film_records"))
