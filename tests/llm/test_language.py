"""Test language identification on held-out data and against a reference naive Bayes model."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from reelsift.llm import jobs, language
from reelsift.llm.language import LanguageModel, NgramHasher
from reelsift.runtime import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

LABELLED = [
    ("the cat, the hat", "en"),
    ("that thing", "en"),
    ("Der Käse", "de"),
    ("zzz", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        create_local_table(spark, LABELLED, "text string, lang string")
    )


def count_ngrams(text):
    cleaned = re.sub(r"[\x00-\x60\x7b-\x7f]+", " ", f" {text.lower()} ")
    return Counter(
        cleaned[i : i + n] for n in (1, 2, 3) for i in range(len(cleaned) - n + 1)
    )


def reference_posteriors(text):
    counts = {
        "de": count_ngrams("Der Käse"),
        "en": count_ngrams("the cat, the hat") + count_ngrams("that thing"),
    }
    vocab = set().union(*counts.values())
    joint_probs = {
        lang: prior
        * math.prod(
            ((counts[lang][ngram] + 0.1) / (counts[lang].total() + 0.1 * len(vocab)))
            ** freq
            for ngram, freq in count_ngrams(text).items()
            if ngram in vocab
        )
        for lang, prior in (("de", 1 / 3), ("en", 2 / 3))
    }
    return {
        lang: prob / sum(joint_probs.values()) for lang, prob in joint_probs.items()
    }


def test_scores_match_naive_bayes_posteriors(spark, model):
    for row in model.predict(
        documents(spark, ["t", "e", "DE", "set", "q", "ä, h"])
    ).collect():
        expected = reference_posteriors(row.text)
        assert row.lang_pred == max(expected, key=expected.get)
        assert row.score == pytest.approx(max(expected.values()), rel=1e-5)


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    def build_count_matrix():
        dense = np.zeros((len(texts), 2**8), dtype=int)
        for rows, buckets, counts in NgramHasher(3, 8).count(
            texts, np.arange(len(texts))
        ):
            dense[rows, buckets] += counts
        return dense

    texts = pa.array(EDGE_CASE_TEXTS[1:9])
    baseline = build_count_matrix()
    monkeypatch.setattr(language, "_CHUNK_CHARACTERS", 7)
    assert (build_count_matrix() == baseline).all()
    assert baseline.sum(axis=1).tolist() == [
        count_ngrams(text).total() for text in EDGE_CASE_TEXTS[1:9]
    ]


def test_classifies_held_out_documents_accurately(spark, data_dir):
    result = jobs.languages(spark, data_dir).toPandas()
    result = result.merge(pd.read_parquet(f"{data_dir}/documents.parquet"), on="doc_id")
    assert 0.1 < result.held_out.mean() < 0.3 and result.score.between(0, 1).all()
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    splits = (
        spark.range(60).toDF("doc_id").select("doc_id", jobs.is_held_out()).collect()
    )
    rng = random.Random(0)
    langs = {doc_id: "ru" if held_out else "en" for doc_id, held_out in splits}
    rows = [
        (doc_id, generate_text(rng, 30, lang), lang) for doc_id, lang in langs.items()
    ]
    result = jobs.languages(spark, write_corpus(tmp_path, documents=rows)).toPandas()
    assert result.held_out.any() and set(result.lang_pred) == {"en"}


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs = with_conflicting_columns(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS)) * 2)
    )
    undetermined = model.predict(docs).where("lang_pred = 'und' AND score = 0")
    assert sorted(row.doc_id for row in undetermined.collect()) == [
        0,
        0,
        1,
        1,
        2,
        2,
        4,
        4,
    ]
    docs_with_letters = docs.where("doc_id NOT IN (0, 1, 2, 4)")
    assert model.keep_identified(docs).collect() == docs_with_letters.collect()


def test_breaks_ties_alphabetically_and_predicts_undetermined_without_labels(spark):
    def fit_predict(rows):
        df = create_local_table(spark, rows, "text string, lang string")
        return LanguageModel.fit(df).predict(df).select("lang_pred", "score").first()

    assert fit_predict([("ab", "y"), ("ab", "x")]) == ("x", 0.5)
    assert fit_predict([("ab", None)]) == ("und", 0.0)
