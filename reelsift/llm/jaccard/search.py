"""The join's two search stages: matching leaders to their followers, and querying index shards."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, when
from pyspark.sql.types import LongType, StructField, StructType

from reelsift.llm.arrays import RaggedArray, find_run_offsets
from reelsift.llm.jaccard.divide_skip import InvertedIndex
from reelsift.llm.jaccard.shingles import Similarity
from reelsift.operators.joins import sharded_cogroup

QUERIES_PER_TASK = 200
_FOLLOWER_SHINGLES_PER_INDEX = 2**19


def search_followers(followers: DataFrame, similarity: Similarity) -> DataFrame:
    """Add `is_linked`: whether each (doc_id, leader, size, shingles) row matches its leader.

    Consecutive followers of the same leader are indexed together and queried with the leader.
    A group need not be co-located, so Spark is free to split a large one across tasks.
    """

    @arrow_udf("boolean")
    def matches_leader(
        leaders: pa.Array, queries: pa.Array, shingles: pa.Array
    ) -> pa.Array:
        is_match = np.zeros(len(leaders), dtype=bool)
        rows = np.flatnonzero(shingles.value_lengths())
        leaders = leaders.take(rows)
        shingles = shingles.take(rows)
        chunk_ids = (
            RaggedArray.from_arrow(shingles).bounds[:-1] // _FOLLOWER_SHINGLES_PER_INDEX
        )
        for start, end in pairwise(
            np.union1d(
                find_run_offsets(leaders.to_numpy()), find_run_offsets(chunk_ids)
            )
        ):
            index = InvertedIndex(RaggedArray.from_arrow(shingles[start:end]))
            query = queries[rows[start]].values.to_numpy()
            min_overlaps = similarity.required_overlap(len(query), index.sizes)
            matches = [
                doc
                for doc, _ in index.divide_skip(
                    query, min_overlaps, min_overlaps <= index.sizes
                )
            ]
            is_match[rows[start:end][matches]] = True
        return pa.array(is_match)

    is_leader, (numerator, denominator) = (
        col("doc_id") == col("leader"),
        similarity.ratio(),
    )
    # Length filter: avoid copying a long leader's shingles for followers too short to match it.
    is_candidate = ~is_leader & (
        col("size") * denominator >= col("query_size") * numerator
    )
    shingle_cols = (
        when(is_candidate, col(name)).otherwise(array())
        for name in ("query", "shingles")
    )
    queries = followers.select("doc_id", "size", "shingles").toDF(
        "leader", "query_size", "query"
    )
    is_linked = (is_leader | matches_leader("leader", *shingle_cols)).alias("is_linked")
    return followers.join(queries, "leader").select(*followers.columns, is_linked)


def connecting_links(
    queries: DataFrame, indexed_docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (label, other) edges between the labels of queries and of matches in their shards.

    Both inputs have (doc_id, shard, label, shared, shingles). Documents with the same label are
    known to be connected, and `shared` is an upper bound on the overlaps to search for. Edges
    between labels that a task has already merged are neither searched for nor returned.
    """

    def search(query_batch: pa.Table, shard: pa.Table) -> Iterator[tuple]:
        searcher = _ShardSearch(query_batch, shard, similarity)
        labels = np.concatenate(
            [shard["label"].to_numpy(), query_batch["label"].to_numpy()]
        )
        doc_labels = labels[: len(shard)]
        query_labels = labels[len(shard) :]
        for query in range(len(query_batch)):
            label = int(query_labels[query])
            candidate_mask = doc_labels != label
            for doc, _, _ in searcher.partners(query, candidate_mask):
                other_label = int(doc_labels[doc])
                yield label, other_label
                candidate_mask &= doc_labels != other_label
                labels[labels == other_label] = label

    return _search_shards(queries, indexed_docs, search, ["label", "other"])


def find_similar_pairs(
    queries: DataFrame, indexed_docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (doc_id, other_id, overlap, union) for matches in a query's shard with a larger id."""

    def search(query_batch: pa.Table, shard: pa.Table) -> Iterator[tuple]:
        searcher = _ShardSearch(query_batch, shard, similarity)
        shard_doc_ids = shard["doc_id"].to_numpy()
        for query, doc_id in enumerate(query_batch["doc_id"].to_pylist()):
            for doc, overlap, union in searcher.partners(query, shard_doc_ids > doc_id):
                yield doc_id, shard_doc_ids[doc], overlap, union

    return _search_shards(
        queries, indexed_docs, search, ["doc_id", "other_id", "overlap", "union"]
    )


def _search_shards(
    queries: DataFrame,
    indexed_docs: DataFrame,
    search: Callable[[pa.Table, pa.Table], Iterator[tuple]],
    names: list[str],
) -> DataFrame:
    """Cogroup queries and documents by shard, and call `search` on bounded batches of queries."""

    def run_search(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        rows = np.array(list(search(query_batch, shard)), np.int64).reshape(
            -1, len(names)
        )
        return pa.table(list(rows.T), names)

    columns = "doc_id", "label", "shared", "shingles", col("shard").alias("index_shard")
    inputs = [
        df.filter("shared > 0").select(*columns) for df in (queries, indexed_docs)
    ]
    schema = StructType([StructField(name, LongType()) for name in names])
    return sharded_cogroup(
        *inputs, ["index_shard"], "doc_id", QUERIES_PER_TASK, run_search, schema
    )


class _ShardSearch:
    def __init__(self, queries: pa.Table, shard: pa.Table, similarity: Similarity):
        self._index = InvertedIndex(RaggedArray.from_arrow(shard["shingles"]))
        self._queries = RaggedArray.from_arrow(queries["shingles"])
        self._similarity = similarity
        self._shared = shard["shared"].to_numpy()
        self._query_shared = queries["shared"].to_numpy()

    def partners(
        self, query: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (doc, overlap, union) for each document in `candidate_mask` matching the query."""
        shingles = self._queries.row(query)
        sizes = self._index.sizes
        min_overlaps = self._similarity.required_overlap(len(shingles), sizes)
        candidate_mask &= min_overlaps <= np.minimum(
            self._shared, self._query_shared[query]
        )
        for doc, overlap in self._index.divide_skip(
            shingles, min_overlaps, candidate_mask
        ):
            yield doc, overlap, len(shingles) + sizes[doc] - overlap
