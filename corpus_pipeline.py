"""Five-stage pipeline that converts raw documents into a token ID store.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema. No stage modifies document text, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelsift.llm import jobs
from reelsift.llm.decontamination import Benchmark
from reelsift.llm.jaccard import drop_near_duplicates
from reelsift.llm.language import LanguageModel
from reelsift.llm.mixing import Mix
from reelsift.llm.tables import read_corpus_table
from reelsift.runtime import resolve_output_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confidently detected language.

    The model is trained on the input's `lang` column. If no document is labeled, all documents
    are returned unfiltered.
    """
    model = LanguageModel.fit(docs)
    return model.keep_identified(docs) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (five-word shingle Jaccard >= 0.8).

    Duplicate rows are kept once. Documents with no words or a null ID are not grouped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null text counts as uncontaminated."""
    return Benchmark(read_corpus_table(spark, sf_dir, "benchmark")).remove_documents(
        docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by weight and shuffle the result. Each document appears zero to three times.

    A null source is ordered last when assigning weights. Documents with no words are dropped.
    """
    return Mix(docs, jobs.rotating_weights).documents()


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token IDs to a new `store` and return each row's location and checksum.

    Rows are written in input order, preserving the shuffled order within each shard of the mix.
    Duplicate rows are stored separately, and null text is stored as just the end token ID.
    """
    path = resolve_output_dir(spark, None, "tokens")
    return jobs.store_and_verify(docs, path, keep_order=True).withColumn(
        "store", lit(path)
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_ids", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet under `output_dir`."""
    base_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{base_dir}/{name}")
    return docs
