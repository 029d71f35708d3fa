"""Candidate generation: prefix filtering, leader selection, sharding and query routing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from reelsift.llm.jaccard.shingles import Similarity
from reelsift.operators.joins import join_aggregate
from reelsift.runtime import get_task_count

# Target size of an index shard, in documents or shingles, whichever is reached first.
SHARD_DOCS = 1_000
SHARD_SHINGLES = 500_000


def prefix_postings(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (shingle, to_come, doc_id, size, shared) for prefix shingles found in multiple sets.

    Under a global shingle ordering, `to_come` counts a set's shared shingles from this one on. At
    the first shingle two sets share, it is an upper bound on their overlap. The prefix is where
    that bound still meets the threshold. Rare shingles sort first, so common passages are pruned.
    """
    postings = shingle_sets.select(
        explode("shingles").alias("shingle"), "doc_id", "size"
    )
    doc_frequencies = postings.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = join_aggregate(postings, doc_frequencies, ["shingle"]).withColumns(
        {
            "to_come": row_number().over(frequency_window),
            "shared": count("*").over(unbounded_window),
        }
    )
    numerator, denominator = similarity.ratio()
    prefixes = ranked.filter(f"bigint(to_come) * {denominator} >= size * {numerator}")
    return prefixes.select("shingle", "to_come", "doc_id", "size", "shared")


def with_leaders(shingle_sets: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add each set's `prefix`, its number of `shared` shingles, and its `leader`.

    Among the sets whose prefixes overlap its own, itself included, the leader is the one with the
    highest fraction of shared shingles. This favors an original over its near-duplicates.
    """
    sort_key = struct(-col("shared") / col("size"), -col("size"), "doc_id")
    shingle_leaders = prefixes.groupBy("shingle").agg(F.min(sort_key).alias("best"))
    doc_leaders = (
        join_aggregate(prefixes, shingle_leaders, ["shingle"])
        .groupBy("doc_id")
        .agg(
            collect_list(struct("shingle", "to_come")).alias("prefix"),
            F.max("shared").alias("shared"),
            F.min("best")["doc_id"].alias("leader"),
        )
    )
    # A set without a prefix cannot match any other, so its shingles can be dropped.
    shingles = when(isnotnull("prefix"), col("shingles")).otherwise(array())
    column_updates = {"leader": coalesce("leader", "doc_id"), "shingles": shingles}
    return shingle_sets.join(doc_leaders, "doc_id", "left").withColumns(column_updates)


def required_shard_count(size: str) -> Column:
    """Return an aggregate for the number of shards needed to index sets of the given sizes."""
    return ceil(greatest(count("*") / SHARD_DOCS, F.sum(size) / SHARD_SHINGLES))


def assign_labels_and_shards(followers: DataFrame, num_shards: int) -> DataFrame:
    """Add `shard`, `label` (the smallest id known to be connected) and the label's `rank`.

    Followers of the same leader are co-located, so a query's matches span few shards.
    """
    leader_stats = followers.groupBy("leader").agg(
        count_if("is_linked").alias("linked"),
        F.min(when(col("is_linked"), col("doc_id"))).alias("first"),
        required_shard_count("size").alias("pieces"),
    )
    group_rank = struct(
        col("linked").alias("members"), least("first", "leader").alias("label")
    )
    singleton_rank = struct(
        lit(1).cast("bigint").alias("members"), col("doc_id").alias("label")
    )
    rank = when(col("is_linked"), group_rank).otherwise(singleton_rank)
    salt = pmod(xxhash64("doc_id"), "pieces")
    shard = pmod(
        F.hash("leader") + salt, get_task_count(followers.sparkSession, num_shards)
    )
    return join_aggregate(followers, leader_stats, ["leader"]).select(
        *["doc_id", "fingerprint", "size", "shared", "prefix", "shingles"],
        *[shard.alias("shard"), rank["label"].alias("label"), rank.alias("rank")],
    )


def route_queries_to_shards(
    sharded_docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return one query per document and shard that may contain a match with a different label.

    A shingle routes a query only if it could be the first one the pair shares. Near-duplicates that
    do not match their leader are therefore routed by their own rare shingles, not by the group's.
    """
    numerator, denominator = similarity.ratio()
    max_match_size = expr(
        f"bigint(to_come) * {numerator + denominator} div {numerator} - size"
    )
    postings = sharded_docs.select("doc_id", "size", "shard", "rank", inline("prefix"))
    postings = postings.withColumn("largest_partner", max_match_size)

    # In each pair, the document in the smaller group is the query. The largest group never queries.
    max_ranks = postings.groupBy("shingle").agg(F.max("rank").alias("highest"))
    query_postings = (
        join_aggregate(postings, max_ranks, ["shingle"])
        .filter("rank < highest")
        .drop("shard")
    )
    shard_stats = postings.groupBy("shingle", "shard").agg(
        F.max("rank").alias("best_rank"),
        F.min("size").alias("least_size"),
        F.max("largest_partner").alias("largest_wanted"),
    )
    candidate_filter = (
        "rank < best_rank AND least_size <= largest_partner AND size <= largest_wanted"
    )
    candidates = query_postings.join(shard_stats, "shingle").filter(candidate_filter)
    routes = candidates.groupBy("doc_id", "shard").agg(
        F.max("to_come").cast("bigint").alias("shared")
    )
    return routes.join(sharded_docs.select("doc_id", "label", "shingles"), "doc_id")
