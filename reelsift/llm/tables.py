"""Corpus tables, each stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "benchmark": ["item_id", "text"],
    "pages": ["page_id", "url", "html"],
    "conversations": ["conv_id", "turn", "role", "text"],
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's `COLUMNS` from a single Parquet file or a directory of Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(COLUMNS[name])
