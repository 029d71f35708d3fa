"""Tests for PII regex matching, the CRF and the tagger. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import time
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsift.llm import jobs, pii
from reelsift.llm.pii.crf import LinearChainCrf
from reelsift.llm.pii.examples import EXAMPLE_SCHEMA
from reelsift.llm.pii.patterns import is_plausible, find_pattern_spans
from reelsift.runtime import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character in "0123456789"]

    def is_valid_card(value):
        reversed_digits = extract_digits(value)[::-1]
        checksum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 13 <= len(reversed_digits) <= 19 and checksum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a@.-+ (é0",
    "b.c",
    "@d.e",
    "1.2",
    "0007.",
    "256.",
    "+4 55",
    "4111111111111111",
    "12345",
]


@settings(database=None, deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


@pytest.mark.parametrize("piece", ["a", "1", "a@", "@a.", "+1", "1-", " @a.b"])
def test_pattern_matching_takes_linear_time_on_repetitive_input(piece):
    start_time = time.process_time()
    find_pattern_spans(piece * 200_000 + " @")
    assert time.process_time() - start_time < 5


@pytest.fixture
def small_crf():
    rng = np.random.default_rng(0)
    crf = LinearChainCrf(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    return crf, rng.integers(0, 6, (11, 2)), np.array([0, 3, 4, 9, 11])


def path_scores(crf, features):
    emissions = crf.emissions(features)
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(crf.transitions[transition] for transition in pairwise(path))
        for path in product(range(3), repeat=len(features))
    }


def test_viterbi_matches_brute_force(small_crf):
    crf, features, bounds = small_crf
    scores = [path_scores(crf, features[start:end]) for start, end in pairwise(bounds)]
    expected = [label for paths in scores for label in max(paths, key=paths.get)]
    assert crf.decode(features, bounds).tolist() == expected


def test_gradients_match_finite_differences(small_crf):
    def loss():
        total = 0.0
        for start, end in pairwise(bounds):
            paths = path_scores(crf, features[start:end])
            total += (
                np.logaddexp.reduce(list(paths.values()))
                - paths[tuple(labels[start:end])]
            )
        return total

    crf, features, bounds = small_crf
    labels = np.arange(11) % 3
    gradients = crf.gradients(features, labels, bounds)
    base_loss = loss()
    for params, gradient in zip((crf.weights, crf.transitions), gradients):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pii.SpanTagger.fit(pii.labelled_examples(docs))


def test_tagger_is_accurate_on_held_out_examples(spark, tagger):
    docs = documents(
        spark, [generate_text(random.Random(seed), 200, "de") for seed in range(20)]
    )
    examples = pii.labelled_examples(docs, examples=1_500, seed=1).collect()
    expected = {
        (index, *span)
        for index, (text, spans) in enumerate(examples)
        for span in spans
        if is_plausible(span.kind, text[span.start : span.end])
    }
    predictions = tagger.tag([row.text for row in examples])
    actual = {
        (index, *span) for index, spans in enumerate(predictions) for span in spans
    }
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_tagger_redacts_alternate_formats_and_preserves_non_pii_text(spark, tagger):
    redactions = {
        "Écris à bob [at] site [dot] org, merci": "Écris à [EMAIL], merci",
        "\U0001f600 ring (212) 555-0187 or +1 212 555 0188.": "\U0001f600 ring [PHONE] or [PHONE].",
        "host 10[.]0[.]12[.]7 sent 4111.1111.1111.1111 out": "host [IP] sent [CARD] out",
        "x 10.0.0.1@b.example y": "x [EMAIL] y",
    }
    non_pii_texts = [
        "We met at noon on 2024-03-15 at the dot com fair, and paid $1,250.00 for v2.10.3.",
        "Order 4111111111111112 of 1987-2003 weighs 3.14159265358 kg, see [12].",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, [*redactions, *non_pii_texts] * 2))
    redacted_df = pii.redact_personal_data(docs, tagger)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == [
        *redactions.values(),
        *non_pii_texts,
    ] * 2


def test_tagger_without_valid_examples_returns_only_pattern_matches(spark):
    invalid_rows = [(None, None), ("a 1", [("name", 0, 1), ("ip", None, 3), None])]
    for rows in ([], invalid_rows):
        tagger = pii.SpanTagger.fit(create_local_table(spark, rows, EXAMPLE_SCHEMA))
        result_df = pii.find_personal_data(
            documents(spark, ["a@b.c (212) 555-0187"]), tagger
        )
        assert result_df.first().personal_data == [("email", 0, 5, True)]


@pytest.mark.parametrize("tables", ["data_dir", "odd_corpus"])
def test_job_reports_all_pattern_matches_and_no_spans_for_unmatched_docs(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    texts = (
        pd.read_parquet(f"{input_dir}/documents.parquet")
        .set_index("doc_id")
        .text.fillna("")
    )
    rows = jobs.personal_data(spark, input_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected = reference_spans(texts[doc_id])
        serialized_spans = ["{}:{}:{}".format(*span) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in pii.KINDS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(",")) and (
            serialized_spans or not spans
        )
