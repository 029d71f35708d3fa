"""Test pruned BM25 search against exhaustive scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelsift.llm.bm25 import Bm25, SearchIndex, search
from reelsift.llm.bm25.index import Shard, term_counts
from reelsift.llm.bm25.wand import (
    BLOCK_DOCS,
    FIRST_WINDOW_BLOCKS,
    SCORE_SCALE,
    ShardSearcher,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def bag(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_search(rows, queries, k, scoring=Bm25()):
    doc_terms = [(doc_id, bag(text)) for doc_id, text in rows]
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    mean_length = sum(terms.total() for _, terms in doc_terms) / len(doc_terms)

    def score(query, terms):
        length_norm = scoring.k1 * (
            1 - scoring.b + scoring.b * terms.total() / mean_length
        )
        return math.fsum(
            math.log1p(
                (len(doc_terms) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (terms[term] * (scoring.k1 + 1) / (terms[term] + length_norm))
            for term in query.keys() & terms.keys()
        )

    for query_id, query in enumerate(map(bag, queries)):
        ranked = sorted((-score(query, terms), doc_id) for doc_id, terms in doc_terms)[
            :k
        ]
        for rank, (neg_score, doc_id) in enumerate(ranked, start=1):
            if neg_score:
                yield query_id, rank, doc_id, pytest.approx(-neg_score, abs=1e-7)


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text) rows with random IDs. A third of the texts are duplicates."""
    rng = random.Random(0)
    texts = [f"the {generate_text(rng, rng.randint(1, 60))}" for _ in range(1_400)]
    texts += [texts[0]] * 700 + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return list(zip(rng.sample(range(-5_000, 5_000), len(texts)), texts))


@pytest.mark.parametrize(
    ("shards", "k", "scoring"), [(1, 10, Bm25()), (40, 3, Bm25(2.0, 0.3))]
)
def test_search_matches_exhaustive_scoring(spark, rows, tmp_path, shards, k, scoring):
    queries = [text for _, text in rows[:40]] + ["the", "unheard of", *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(documents(spark, rows)).repartition(shards)
    index = SearchIndex.build(docs, str(tmp_path))
    queries_df = with_conflicting_columns(documents(spark, queries))
    actual = search(index, queries_df, k, "doc_id", scoring=scoring, block_terms=500)
    assert index.n_shards == shards
    assert sorted(map(tuple, actual.collect())) == list(
        reference_search(rows, queries, k, scoring)
    )


@pytest.fixture(scope="module")
def needle_in_hay(spark, tmp_path_factory):
    texts = ["hay hay hay", *["hay and straw"] * 3_000, "hay and needle"]
    index = SearchIndex.build(
        documents(spark, texts, 1), str(tmp_path_factory.mktemp("index"))
    )
    return Shard.from_row(index.shards.toArrow().to_batches()[0], 0)


def test_common_term_is_probed_only_for_pivot_documents(needle_in_hay):
    searcher = ShardSearcher(needle_in_hay, Bm25(), mean_length=3)
    terms = term_counts(pa.array(["hay", "needle"]))[0].values
    top_docs, _ = searcher.top_k(
        terms, np.array([0.01, 7.0]), k=1, threshold=SCORE_SCALE
    )
    assert top_docs.tolist() == [3_001] and searcher.postings_read == 2


def test_skips_blocks_that_cannot_beat_current_top_score(needle_in_hay):
    searcher = ShardSearcher(needle_in_hay, Bm25(), mean_length=3)
    top_docs, _ = searcher.top_k(
        term_counts(pa.array(["hay"]))[0].values, np.array([1.0]), k=1
    )
    assert (
        top_docs.tolist() == [0]
        and searcher.postings_read == FIRST_WINDOW_BLOCKS * BLOCK_DOCS
    )


def test_keeps_duplicate_documents_and_merges_queries_by_id(spark, tmp_path):
    rows = [(1, "a b"), (1, "a b"), (2, "b c"), (3, None)]
    index = SearchIndex.build(documents(spark, [*rows, (None, "a")]), str(tmp_path))
    queries_df = documents(spark, [(0, "a"), (0, "a c"), (None, "b")])
    actual = search(index, queries_df, query_id="doc_id").collect()
    assert sorted(map(tuple, actual)) == list(reference_search(rows, ["a c"], 10))
