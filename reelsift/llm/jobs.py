"""Jobs that run each operator on a directory of tables and report on every input row.

Jobs that write files use `output_dir`, which defaults to a new subdirectory of the shared directory.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    substring_index,
    transform,
    when,
)

from reelsift.llm import bm25, chat, jaccard, pii, tokens, warc
from reelsift.llm.decontamination import Benchmark
from reelsift.llm.language import LanguageModel
from reelsift.llm.mixing import Mix, Source, Weights
from reelsift.llm.tables import read_corpus_table
from reelsift.runtime import resolve_output_dir

STORE_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
NEAR_DUPLICATE_SIMILARITY = jaccard.Similarity(words=4, threshold=0.85)
LANGUAGE_FOLDS = 5
QUERY_STRIDE = 100


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set for evaluating language identification."""
    return crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0


def rotating_weights(sources: list[Source]) -> Weights:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle([1, 2, 3])))


def store_and_verify(
    docs: DataFrame,
    path: str,
    tokenizer_dir: str | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Write a token store, read it back, and report each document's offset, length and checksum."""
    tokenizer = tokens.tokenizer_path(STORE_TOKENIZER, tokenizer_dir)
    store = tokens.TokenStore.write(
        docs, path, tokenizer, END_OF_DOCUMENT_ID, keep_order=keep_order
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def format_and_audit(turns: DataFrame, path: str) -> DataFrame:
    """Write conversations as tagged turns, read them back, and report their digests."""
    formatted = chat.format_conversations(turns, chat.TAGGED_TURNS)
    formatted.write.parquet(path)
    return chat.audit_tagged_turns(
        turns.sparkSession.read.schema(formatted.schema).parquet(path)
    )


def token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Store the token ids of all documents in compressed files, and verify them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return store_and_verify(
        docs, resolve_output_dir(spark, output_dir, "tokens"), tokenizer_dir
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    similarity: jaccard.Similarity = NEAR_DUPLICATE_SIMILARITY,
) -> DataFrame:
    """Label each document with the smallest id in its group of exact and near-duplicates."""
    return jaccard.JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), similarity
    ).groups()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document without exposing their values.

    The counts and `base_sha256` cover only pattern matches, which are deterministic. `spans` also
    includes predictions from the tagger, which is trained on examples generated from the corpus.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    tagged_docs = pii.find_personal_data(
        docs, pii.SpanTagger.fit(pii.labelled_examples(docs))
    )
    pattern_matches = F.filter("personal_data", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return F.size(
            F.filter(pattern_matches, lambda span: span["kind"] == kind)
        ).cast("bigint")

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return tagged_docs.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans("personal_data").alias("spans"),
    )


def web_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, make them seekable, and read back each record's metadata."""
    archive_dir = resolve_output_dir(spark, output_dir, "archive")
    archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{archive_dir}/streams"
    )
    failure = (
        warc.normalize_archives(archives, f"{archive_dir}/seekable")
        .dropna(subset="error")
        .first()
    )
    if failure:
        raise OSError(f"{failure.source} cannot be read back: {failure.error}")

    # A revisit record has no payload, so take the size and digest from its headers.
    is_revisit = col("record_type") == "revisit"
    size = when(is_revisit, col("http_fields")["content-length"].cast("bigint"))
    digest = when(is_revisit, substring_index("declared_digest", ":", -1))
    return warc.read_records(spark, f"{archive_dir}/seekable").select(
        warc.page_id_of("record_id").alias("page_id"),
        size.otherwise(octet_length("payload")).alias("payload_bytes"),
        digest.otherwise(sha2("payload", 256)).alias("payload_digest"),
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with round-robin weights, and report the words used from each document."""
    return Mix(
        read_corpus_table(spark, data_dir, "documents"), rotating_weights
    ).usage()


def related_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Build a BM25 index of all documents, and query it with the full text of every 100th one."""
    docs = read_corpus_table(spark, data_dir, "documents")
    index = bm25.SearchIndex.build(docs, resolve_output_dir(spark, output_dir, "index"))
    return bm25.search(
        index, docs.filter(col("doc_id") % QUERY_STRIDE == 0), k, "doc_id"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure benchmark contamination in each document."""
    benchmark = Benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    return benchmark.find_in(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def formatted_chats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Format all conversations with their loss masks, and audit the written output."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_and_audit(turns, resolve_output_dir(spark, output_dir, "chats"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = CONTEXT_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the tokens in each document, and flag documents over the context length `limit`."""
    tokenizer = tokens.tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = tokens.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents, and predict each document's language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~is_held_out())).predict(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
