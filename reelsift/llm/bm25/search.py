"""Distributed BM25 search for a DataFrame of queries.

Query terms are weighted by corpus-wide IDF, and queries are grouped into blocks. Each task searches
one shard for one query block, so neither side is broadcast or has to fit in memory. Shards are
searched in rounds of increasing size, using each query's current k-th best score as its pruning
threshold. Each round therefore returns a small multiple of k rows per query, regardless of how
many shards it covers.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    log1p,
    pmod,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelsift.functions.columns import named
from reelsift.llm.arrays import RaggedArray
from reelsift.llm.batches import to_record_batch, apply_text_udf, map_batches
from reelsift.llm.bm25.index import SearchIndex, Shard, term_counts
from reelsift.llm.bm25.wand import SCORE_SCALE, Bm25, ShardSearcher
from reelsift.operators.ordering import top_k_per_group
from reelsift.runtime import create_local_table, settle, get_task_count

BLOCK_TERMS = 2**19
SEARCH_ROUND_GROWTH_FACTOR = 8

_TERMS_SCHEMA = pa.schema({"terms": pa.list_(pa.int64())})
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "doc_id": pa.int64(), "units": pa.float64()}
)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    query_id: str = "query_id",
    text_col: str = "text",
    scoring: Bm25 = Bm25(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top `k` documents per query as (query_id, rank, doc_id, score), ranked from 1.

    Scores are summed over the query's distinct terms, with idf = ln(1 + (N - n + 0.5) / (n + 0.5))
    for a term that occurs in n of N documents. Ties are broken by ascending doc_id. Documents must
    match at least one query term, so null or empty queries return no results. Rows with the same
    integer ID are merged into one query with the union of their terms. Rows with a null ID and any
    extra columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    idf_df = settle(_compute_query_idf(index, queries, query_id, text_col))
    n_blocks = math.ceil(
        (idf_df.agg(F.sum(size("terms"))).first()[0] or 1) / block_terms
    )
    top_k = create_local_table(
        queries.sparkSession, [], from_arrow_schema(_HITS_SCHEMA).add("rank", "integer")
    )
    for shards in _iter_search_rounds(index):
        thresholds = top_k.where(col("rank") == k).select("query_id", "units")
        blocks = _pack(
            idf_df.join(thresholds, "query_id", "left").fillna({"units": 0}), n_blocks
        )
        pairs = shards.join(settle(blocks).hint("shuffle_replicate_nl"))
        hits = top_k.drop("rank").union(_search_pairs(pairs, index, scoring, k))
        top_k = settle(
            top_k_per_group(hits, ["query_id"], [desc("units"), "doc_id"], k, "rank")
        )
    score = col("units") / SCORE_SCALE
    return top_k.select("query_id", "rank", "doc_id", score.alias("score"))


def _compute_query_idf(
    index: SearchIndex, queries: DataFrame, query_id: str, text_col: str
) -> DataFrame:
    """Return (query_id, terms, idf), with terms sorted and out-of-vocabulary terms dropped."""
    ids = named(query_id).cast("bigint")
    tokens = apply_text_udf(
        text_col,
        lambda texts: [term_counts(texts)[0].to_arrow()],
        _TERMS_SCHEMA,
        "terms_of",
    )
    tokenized = queries.where(ids.isNotNull()).select(
        ids.alias("query_id"), tokens.alias("found")
    )
    terms = tokenized.select("query_id", explode("found.terms").alias("term"))
    idf = log1p((index.n_docs - col("holders") + 0.5) / (col("holders") + 0.5))
    idf_df = terms.join(index.terms, "term").select(
        "query_id", "term", idf.alias("idf")
    )
    pairs = sort_array(collect_list(struct("term", "idf"))).alias("pairs")
    grouped_df = (
        idf_df.repartition("query_id").distinct().groupBy("query_id").agg(pairs)
    )
    return grouped_df.select("query_id", col("pairs.term").alias("terms"), "pairs.idf")


def _iter_search_rounds(index: SearchIndex) -> Iterator[DataFrame]:
    """Yield all shards in random groups that grow exponentially from about one shard per core."""
    low = 0.0
    high = get_task_count(index.shards.sparkSession) / max(index.n_shards, 1)
    while low < 1:
        yield index.shards.where((col("lot") >= low) & (col("lot") < high))
        low = high
        high = high * SEARCH_ROUND_GROWTH_FACTOR


def _pack(queries: DataFrame, n_blocks: int) -> DataFrame:
    """Hash-partition queries into blocks and aggregate each block into a single row."""
    keyed_df = queries.withColumn("block", pmod(F.hash("query_id"), n_blocks))
    agg_expr = collect_list(struct("query_id", "units", "terms", "idf")).alias(
        "queries"
    )
    return (
        keyed_df.repartitionById(n_blocks, "block")
        .groupBy("block")
        .agg(agg_expr)
        .drop("block")
    )


def _search_pairs(
    pairs: DataFrame, index: SearchIndex, scoring: Bm25, k: int
) -> DataFrame:
    """Search each (shard, query block) pair and return its top `k` hits per query."""
    mean_length = max(index.n_words, 1) / max(index.n_docs, 1)

    def search_block(searcher: ShardSearcher, block: pa.StructArray) -> pa.RecordBatch:
        ids, thresholds, terms, idf = block.flatten()
        terms, idf = RaggedArray.from_arrow(terms), RaggedArray.from_arrow(idf)
        hits = [
            searcher.top_k(terms.row(query_index), idf.row(query_index), k, threshold)
            for query_index, threshold in enumerate(thresholds.to_pylist())
        ]
        hit_query_ids = np.repeat(ids.to_numpy(), [len(doc_ids) for doc_ids, _ in hits])
        return to_record_batch(
            _HITS_SCHEMA, hit_query_ids, *map(np.concatenate, zip(*hits))
        )

    def search_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch["queries"]):
                searcher = ShardSearcher(
                    Shard.from_row(batch, row), scoring, mean_length
                )
                yield search_block(searcher, block.values)

    return map_batches(pairs, search_rows, _HITS_SCHEMA)
