"""Test the Jaccard similarity join and its building blocks against brute-force references."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsift.llm.arrays import RaggedArray, lengths_to_offsets
from reelsift.llm.jaccard import (
    JaccardJoin,
    Similarity,
    drop_near_duplicates,
    join,
    routing,
    search,
)
from reelsift.llm.jaccard.components import connected_components
from reelsift.llm.jaccard.divide_skip import InvertedIndex
from reelsift.runtime import create_local_table, materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
)


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def reference_shingle_sets(texts, similarity):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        return {tuple(words[start : start + similarity.words]) for start in starts}

    return list(map(get_shingles, texts))


def reference_similar_pairs(sets, similarity):
    pairs = combinations(enumerate(sets), 2)
    threshold = Fraction(str(similarity.threshold))
    scores = {(i, j): Fraction(len(a & b), len(a | b)) for (i, a), (j, b) in pairs if a}
    return {pair: float(score) for pair, score in scores.items() if score >= threshold}


def make_overlapping_texts(seed):
    """Generate clusters near the threshold, an edit chain, excerpts and shared boilerplate."""
    rng = random.Random(seed)
    boilerplate = generate_text(rng, 60)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "X", "a b", "a b c"]
    for _ in range(6):
        base = generate_text(rng, rng.randint(30, 120))
        texts += [make_near_duplicate(rng, base, rng.randint(0, 4)) for _ in range(20)]
        texts += [base[: rng.randint(len(base) // 2, len(base))] for _ in range(5)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 25))} {boilerplate}" for _ in range(60)
    ]
    texts.append(generate_text(rng, 100))
    for _ in range(40):
        texts.append(make_near_duplicate(rng, texts[-1], 1))
    rng.shuffle(texts)
    return texts


SETS = st.sets(st.integers(0, 11), min_size=1)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(SETS, st.integers(1, 6), st.booleans()), min_size=1, max_size=25
    ),
    SETS,
)
def test_divide_skip_finds_documents_meeting_min_overlap(docs, query):
    sets, min_overlap, eligible = zip(*docs)
    flat = np.array([shingle for shingles in sets for shingle in sorted(shingles)])
    index = InvertedIndex(RaggedArray(flat, lengths_to_offsets(list(map(len, sets)))))
    overlaps = enumerate(len(shingles & query) for shingles in sets)
    assert list(
        index.divide_skip(*map(np.array, (sorted(query), min_overlap, eligible)))
    ) == [
        (doc, overlap)
        for doc, overlap in overlaps
        if eligible[doc] and overlap >= min_overlap[doc]
    ]


@pytest.mark.parametrize(
    ("similarity", "shard_docs"),
    [(Similarity(4, 0.85), 1_000), (Similarity(), 8), (Similarity(1, 0.5), 40)],
)
def test_groups_and_edges_match_all_pairs_comparison(
    spark, monkeypatch, similarity, shard_docs
):
    monkeypatch.setattr(routing, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(search, "QUERIES_PER_TASK", shard_docs)
    texts = make_overlapping_texts(shard_docs)
    jaccard_join = JaccardJoin(
        with_conflicting_columns(documents(spark, texts)), similarity
    )
    sets = reference_shingle_sets(texts, similarity)
    edges = reference_similar_pairs(sets, similarity)
    ids = range(len(texts))
    roots = reference_connected_components(ids, edges)
    assert sorted(jaccard_join.groups().collect()) == [
        (n, len(sets[n]), roots[n]) for n in ids
    ]

    canonical = {n: sets.index(sets[n]) if sets[n] else n for n in ids}
    assert dict(jaccard_join.representatives().collect()) == canonical
    canonical_pairs = [
        (i, j, edges[i, j]) for i, j in edges if (canonical[i], canonical[j]) == (i, j)
    ]
    assert sorted(jaccard_join.pairs().collect()) == canonical_pairs
    degrees = Counter(node for edge in edges for node in edge)
    assert sorted(jaccard_join.link_counts().collect()) == [
        (n, degrees[n]) for n in ids
    ]


def test_skips_search_for_near_duplicates_of_a_leader(spark, monkeypatch):
    def spy_connecting_links(queries, *args):
        query_counts.append(queries.count())
        return search.connecting_links(queries, *args)

    monkeypatch.setattr(routing, "SHARD_DOCS", 20)
    monkeypatch.setattr(join, "connecting_links", spy_connecting_links)
    words = [f"w{i}" for i in range(200)]
    query_counts = []

    def make_variant(doc_id, n_edits):
        positions = random.Random(doc_id).sample(range(5, 200, 10), n_edits)
        return " ".join(
            f"own{doc_id}" if i in positions else word for i, word in enumerate(words)
        )

    # With five edits, a variant passes the count filter but is below the similarity threshold.
    texts = [
        make_variant(i, n_edits)
        for i, n_edits in enumerate([0] + [2] * 300 + [5] * 100)
    ]
    groups = JaccardJoin(documents(spark, texts)).groups().collect()
    assert {row.component_id for row in groups} == {0, *range(301, 401)}
    assert query_counts == [0]


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    words = [f"w{i}" for i in range(14)]
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    expected = [
        (-3, " ".join(words)),
        (5, below_threshold),
        (6, None),
        (7, ""),
        (None, "x"),
        (None, "x"),
    ]
    duplicates = [(4, at_threshold), expected[0], (5, "short"), (6, None)]
    docs = with_conflicting_columns(documents(spark, duplicates + expected))
    actual = drop_near_duplicates(docs)
    assert actual.columns == docs.columns
    assert sorted((row[:2] for row in actual.collect()), key=str) == sorted(
        expected, key=str
    )


def test_merges_connected_components_across_tasks(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(200, 260)),
        (7, 7),
        (301, 300),
    ]
    rng.shuffle(edges)
    edges_df = materialize(create_local_table(spark, edges, "a bigint, b bigint"))
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(edges_df, edges_per_task=25).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
