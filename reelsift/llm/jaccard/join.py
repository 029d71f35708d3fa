"""An exact Jaccard self-join that finds similar pairs (links) and their connected components.

1. A count filter prunes documents that share too few shingles with the corpus (`screening`).
2. Documents with identical shingle sets are deduplicated, keeping the smallest id.
3. Each document's *prefix* is computed: enough of its rarest shingles that any two similar
   documents share a prefix shingle.
4. Each document is assigned a *leader*, the most representative document sharing a prefix shingle.
   A leader and its matching followers get the same *label*. This clusters near-duplicates in
   linear time.
5. The documents are indexed in shards of bounded size. Each one queries every shard where its
   prefix overlaps that of a larger labelled group, so no link between different labels is missed.
6. The labels are merged into connected components.

Both searches are T-occurrence searches using DivideSkip. Nothing is sampled or capped: step 4 only
lets step 5 skip pairs that are already known to be connected.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    struct,
)

from reelsift.functions.columns import named
from reelsift.llm.batches import apply_text_udf, sanitize_text
from reelsift.llm.jaccard.components import connected_components
from reelsift.llm.jaccard.routing import (
    assign_labels_and_shards,
    prefix_postings,
    route_queries_to_shards,
    required_shard_count,
    with_leaders,
)
from reelsift.llm.jaccard.screening import screen_candidates
from reelsift.llm.jaccard.search import (
    find_similar_pairs,
    connecting_links,
    search_followers,
)
from reelsift.llm.jaccard.shingles import Similarity
from reelsift.operators.joins import join_aggregate
from reelsift.operators.ordering import top_k_per_group
from reelsift.runtime import settle

_SHINGLE_SET_SCHEMA = pa.schema(
    {"size": pa.int64(), "fingerprint": pa.binary(), "shingles": pa.list_(pa.int64())}
)


class JaccardJoin:
    """A similarity self-join on the full text of `docs`, which must have integer ids.

    A text that is null or has no words has no shingles and matches nothing. Rows with a null id
    and extra columns are ignored. Rows that share an id are treated as one document, using their
    largest shingle set.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        doc_id: str = "doc_id",
        text: str = "text",
    ):
        id_col = named(doc_id).cast("bigint")
        self._similarity = similarity
        texts = docs.filter(id_col.isNotNull()).select(
            id_col.alias("doc_id"), sanitize_text(text).alias("text")
        )
        self._screened = settle(screen_candidates(texts, similarity))
        candidates = self._screened.filter("may_link").select("doc_id", "n_shingles")
        self._shards = candidates.agg(required_shard_count("n_shingles")).first()[0]

        candidate_texts = texts.join(candidates.hint("shuffle_hash"), "doc_id")
        shingle_sets = settle(_build_shingle_sets(candidate_texts, similarity))
        self._members = shingle_sets.select("doc_id", "fingerprint")
        distinct_sets = settle(
            top_k_per_group(shingle_sets, ["fingerprint"], ["doc_id"], 1).drop("place")
        )
        prefixes = settle(prefix_postings(distinct_sets, similarity))
        self._followers = settle(with_leaders(distinct_sets, prefixes))

    def groups(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id), identifying components by their smallest id."""
        followers = settle(search_followers(self._followers, self._similarity))
        sharded_docs = settle(assign_labels_and_shards(followers, self._shards))
        queries = settle(route_queries_to_shards(sharded_docs, self._similarity))
        links = settle(connecting_links(queries, sharded_docs, self._similarity))

        docs_with_roots = sharded_docs.join(
            connected_components(links).toDF("label", "root"), "label", "left"
        )
        set_components = docs_with_roots.select(
            "fingerprint", coalesce("root", "label").alias("component_id")
        )
        components = self._members.join(set_components, "fingerprint")
        return self._screened.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
        )

    def representatives(self) -> DataFrame:
        """Map each `doc_id` to `representative_id`, the smallest id with the same shingle set."""
        representative_ids = self._followers.select(
            "fingerprint", col("doc_id").alias("first")
        )
        mapped_docs = self._screened.join(
            self._members.join(representative_ids, "fingerprint"), "doc_id", "left"
        )
        return mapped_docs.select(
            "doc_id", coalesce("first", "doc_id").alias("representative_id")
        )

    def pairs(self) -> DataFrame:
        """Return (doc_id, other_id, similarity) for all similar representatives, smaller id first.

        Unlike `groups`, the output grows quadratically with the size of a near-duplicate group.
        """
        unlabelled = self._followers.withColumn("is_linked", lit(False))
        sharded_docs = settle(assign_labels_and_shards(unlabelled, self._shards))
        links = find_similar_pairs(
            settle(route_queries_to_shards(sharded_docs, self._similarity)),
            sharded_docs,
            self._similarity,
        )
        similarity = col("overlap") / col("union")
        return links.select("doc_id", "other_id", similarity.alias("similarity"))

    def link_counts(self) -> DataFrame:
        """Return (doc_id, n_links), counting other similar documents, including exact duplicates."""
        members = settle(self.representatives())
        member_counts = members.groupBy("representative_id").count()
        both_directions = array(
            array("doc_id", "other_id"), array("other_id", "doc_id")
        )
        links = self.pairs().select(explode(both_directions).alias("ends"))
        neighbors = links.select(col("ends")[0], col("ends")[1]).toDF(
            "own", "representative_id"
        )
        neighbor_counts = join_aggregate(
            neighbors, member_counts, ["representative_id"]
        ).select("own", "count")
        totals = (
            member_counts.union(neighbor_counts)
            .groupBy("representative_id")
            .agg(F.sum("count").alias("all"))
        )
        doc_totals = join_aggregate(members, totals, ["representative_id"])
        return doc_totals.select("doc_id", (col("all") - 1).alias("n_links"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `JaccardJoin.groups` component, unchanged.

    If several rows share that id, one with the longest text is kept. All null-id rows are kept.
    """
    groups = JaccardJoin(docs, similarity, doc_id, text).groups()
    canonical_ids = (
        groups.filter("doc_id = component_id").select("doc_id").hint("shuffle_hash")
    )
    id_col = named(doc_id).cast("bigint")
    rows = docs.select(id_col.alias("doc_id"), struct("*").alias("row")).join(
        canonical_ids, "doc_id"
    )
    longest_first = [octet_length(col("row")[text]).desc(), col("row")[text]]
    deduplicated = top_k_per_group(rows, ["doc_id"], longest_first, 1).select("row.*")
    return deduplicated.union(docs.filter(id_col.isNull()))


def _build_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (doc_id, size, fingerprint, shingles) for the largest shingle set of each id."""

    def shingle_batch(batch: pa.Array) -> tuple:
        shingle_sets = similarity.shingle_sets(batch)
        fingerprints = [
            xxhash.xxh3_128_digest(shingle_sets.row(row)) for row in range(len(batch))
        ]
        return np.diff(shingle_sets.bounds), fingerprints, shingle_sets.to_arrow()

    shingle_sets = texts.select(
        "doc_id",
        apply_text_udf("text", shingle_batch, _SHINGLE_SET_SCHEMA, "shingle").alias(
            "set"
        ),
    )
    largest_sets = top_k_per_group(
        shingle_sets, ["doc_id"], [desc("set.size"), "set.fingerprint"], 1
    )
    return largest_sets.select("doc_id", "set.*")
