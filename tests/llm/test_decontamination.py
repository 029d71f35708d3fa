"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from reelsift.llm import decontamination
from reelsift.llm.decontamination import Benchmark
from reelsift.llm.words import window_hashes
from reelsift.runtime import create_local_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def benchmark(spark, texts, **options):
    return Benchmark(
        create_local_table(spark, enumerate(texts), "item_id int, text string"),
        **options
    )


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_hits(text, items, window_size):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in enumerate(map(words_of, items)):
        length = min(len(item), window_size)
        ngrams = {
            tuple(item[i : i + length]) for i in range(len(item) - length + 1) if item
        }
        for i in range(len(words)):
            if tuple(words[i : i + length]) in ngrams:
                hit_positions.update(range(i, i + length))
                matched_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("trouble", ["none", "several lots", "colliding hashes"])
def test_hits_match_brute_force_search(spark, monkeypatch, trouble):
    def make_text(n_words):
        return "".join(
            rng.choice("abcdeF") + rng.choice([" ", ",\n"]) for _ in range(n_words)
        )

    if trouble == "colliding hashes":
        monkeypatch.setattr(
            decontamination,
            "window_hashes",
            lambda *args: (hashes % 7 for hashes in window_hashes(*args)),
        )
    rng = random.Random(1)
    items = [make_text(rng.randint(3, 9)) for _ in range(12)] + [
        "same " * 9,
        "日本語",
        "",
        None,
    ]
    texts = [make_text(rng.randint(0, 40)) for _ in range(60)] + EDGE_CASE_TEXTS
    options = {"lot_bytes": 120} if trouble == "several lots" else {}
    actual = (
        benchmark(spark, items, window=4, **options)
        .find_in(documents(spark, texts))
        .collect()
    )
    assert len(actual) == len(texts) and 10 < sum(row.n_hit > 0 for row in actual) < 60
    for row in actual:
        assert (row.n_words, row.hit_words, row.item_ids) == reference_hits(
            row.text, items, 4
        )


def test_removes_documents_with_at_least_five_percent_overlap(spark):
    texts = ["leak " + "fine " * 19, "leak " + "fine " * 20, "leaky", None]
    docs = with_conflicting_columns(documents(spark, list(enumerate(texts)) * 2))
    clean_docs = benchmark(spark, ["LEAK!"]).remove_documents(docs)
    assert clean_docs.collect() == docs.filter("doc_id > 0").collect()


def test_remove_spans_preserves_surrounding_text(spark):
    texts = ["Só: One, TWO; three. É one two", "one", "two three", "one two", None, ""]
    cleaned = benchmark(spark, ["one two three"], window=2).remove_spans(
        documents(spark, texts)
    )
    assert [row.text for row in cleaned.collect()] == [
        "Só: . É ",
        "one",
        "",
        "",
        None,
        "",
    ]


def test_scans_documents_once_without_shuffle(spark, capsys):
    benchmark(spark, ["leak"]).remove_documents(documents(spark, ["text"])).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
