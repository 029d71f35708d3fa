"""Compare token counts and stored IDs with the tokenizers library's output on unchunked texts."""

import json
import random
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from reelsift.llm import jobs
from reelsift.llm.tokens import StoreSettings, TokenStore, count_tokens, tokenizer_path
from reelsift.llm.tokens.tokenizer import BatchTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

WORD_BPE = jobs.STORE_TOKENIZER
BYTE_BPE = jobs.COUNTING_TOKENIZER
TEXT_FRAGMENTS = [*"aZst1 \n\t'.<é́Σİ \u0085 　\x1c\0の", "  ", "'ll", "<|endoftext|>"]


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def batch_tokenizer(name):
    return BatchTokenizer(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def collect_rows(batches):
    return [row for batch in batches for row in batch.to_arrow().to_pylist()]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=10
    )
)
def test_chunked_encoding_matches_reference(name, texts):
    tokenizer = batch_tokenizer(name)
    batch = pa.array(texts, pa.string())
    expected = [reference_token_ids(name, text) for text in texts]
    assert collect_rows(tokenizer.encode(batch)) == expected

    pre_tokens, slices = tokenizer.pre_tokenize(batch)
    counts = np.array(tokenizer.count_pieces(pre_tokens))
    assert [counts[indices].sum() for indices in collect_rows(slices)] == list(
        map(len, expected)
    )


@cache
def with_added_tokens(option):
    tokenizer = Tokenizer.from_str(library(BYTE_BPE).to_str())
    tokenizer.add_tokens(
        [AddedToken(token, **{option: True}) for token in ("<t.", "a.a", "st")]
    )
    return tokenizer, BatchTokenizer(tokenizer.to_str())


@pytest.mark.parametrize("option", ["special", "lstrip", "rstrip", "single_word"])
@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from([*"a. \n\tの", "<t.", "a.a", "st"])).map("".join))
)
def test_chunked_encoding_matches_reference_with_added_tokens(option, texts):
    reference, chunked = with_added_tokens(option)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert collect_rows(chunked.encode(pa.array(texts, pa.string()))) == expected


@pytest.mark.parametrize(
    "line", ["some words <|endoftext|> and more ", "汉字没有空格。\n"]
)
def test_long_text_is_chunked_before_encoding(line):
    tokenizer = batch_tokenizer(WORD_BPE)
    batch = pa.array([line * 2_000])
    assert max(map(len, tokenizer._chunks(batch).values.to_pylist())) <= len(line) + 1
    assert collect_rows(tokenizer.encode(batch)) == [
        reference_token_ids(WORD_BPE, line * 2_000)
    ]


def test_trailing_whitespace_is_tokenized_independently_of_next_text():
    texts = ["a\n\n", "b", "\n\n", "", "c"]
    actual = collect_rows(batch_tokenizer(BYTE_BPE).encode(pa.array(texts)))
    assert actual == [reference_token_ids(BYTE_BPE, text) for text in texts]


def test_multi_slice_batch_preserves_text_boundaries():
    rng = random.Random(0)
    texts = [generate_text(rng, 100_000, lang) for lang in ("en", "de", "ru")] + [""]
    actual = collect_rows(batch_tokenizer(WORD_BPE).encode(pa.array(texts)))
    assert actual == [reference_token_ids(WORD_BPE, text) for text in texts]


def test_unsupported_tokenizer_config_falls_back_to_unchunked_encoding():
    config = json.loads(library(BYTE_BPE).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = "one,two.three"
    actual = BatchTokenizer(config_json).encode(pa.array([text]))
    assert collect_rows(actual) == [Tokenizer.from_str(config_json).encode(text).ids]


@pytest.mark.parametrize(
    ("name", "frequent"), [(BYTE_BPE, 0), (BYTE_BPE, 20), (WORD_BPE, 10**6)]
)
def test_counts_are_exact_regardless_of_broadcast_size(spark, name, frequent):
    texts = [
        generate_text(random.Random(seed), 80) for seed in range(20)
    ] + EDGE_CASE_TEXTS
    docs = with_conflicting_columns(documents(spark, texts))
    assert sorted(
        count_tokens(docs, tokenizer_path(name), frequent=frequent).collect()
    ) == [
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("frequent", [0, 100])
def test_duplicate_rows_and_ids_are_counted_separately(spark, frequent):
    rows = [(1, "a b"), (1, "a b"), (1, "a b c"), (None, "a"), (None, "b a"), (0, None)]
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_path(BYTE_BPE), frequent=frequent
    )
    expected = [(1, 3, 2), (1, 3, 2), (1, 5, 3), (None, 1, 1), (None, 3, 2), (0, 0, 0)]
    assert Counter(counts_df.collect()) == Counter(expected)


def test_token_counts_job_flags_documents_over_limit(spark, data_dir):
    texts = pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id").text
    counts = texts.map(lambda text: len(reference_token_ids(BYTE_BPE, text)))
    actual = (
        jobs.token_counts(spark, data_dir)
        .toPandas()
        .set_index("doc_id")
        .loc[texts.index]
    )
    assert (actual.n_tokens == counts).all() and (
        actual.over_limit == (counts > 512)
    ).all()


@pytest.mark.parametrize("tables", ["data_dir", "odd_corpus"])
def test_token_ids_job_matches_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = []
    start = 0
    for row in (
        pd.read_parquet(f"{input_dir}/documents.parquet")
        .sort_values("doc_id")
        .itertuples()
    ):
        ids = np.array([*reference_token_ids(WORD_BPE, row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(jobs.token_ids(spark, input_dir).collect()) == expected


def test_store_round_trips_duplicate_rows_null_doc_ids_and_32_bit_token_ids(
    spark, tmp_path
):
    rows = [(None, "first"), *[(4, "again and again")] * 30, (9, None)]
    docs = with_conflicting_columns(documents(spark, rows[::-1]))
    store = TokenStore.write(
        docs, str(tmp_path / "a b"), tokenizer_path(BYTE_BPE), end_id=70_000
    )
    actual = sorted(store.read().collect(), key=lambda row: row.start)
    assert [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (doc_id, [*reference_token_ids(BYTE_BPE, text), 70_000])
        for doc_id, text in rows
    ]
    assert store.index().where("doc_id = 4").select("file").distinct().count() > 1


def test_keep_order_preserves_input_order(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "without an id")] * 2
    random.Random(0).shuffle(rows)
    docs = with_conflicting_columns(documents(spark, rows))
    tokenizer = tokenizer_path(WORD_BPE)
    store = TokenStore.write(docs, str(tmp_path), tokenizer, end_id=2, keep_order=True)
    actual = sorted(store.read().collect(), key=lambda row: row.start)
    assert [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (doc_id, [*reference_token_ids(WORD_BPE, text), 2]) for doc_id, text in rows
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert len(list(tmp_path.glob("*.bin"))) == docs.rdd.getNumPartitions() > 1


@pytest.fixture
def short_texts():
    rng = random.Random(0)
    return [generate_text(rng, 25) for _ in range(1_500)]


@pytest.fixture
def store(spark, short_texts, tmp_path):
    docs = documents(spark, short_texts)
    store_settings = StoreSettings(dictionary_bytes=2**14)
    return TokenStore.write(
        docs, str(tmp_path), tokenizer_path(WORD_BPE), 2, settings=store_settings
    )


def test_single_document_is_readable_with_plain_zstandard(store, short_texts, tmp_path):
    entry = store.index().where("doc_id = 700").first()
    frame = (tmp_path / entry.file).read_bytes()[
        entry.offset : entry.offset + entry.length
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zdict").read_bytes()
    )
    data = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert np.frombuffer(data, "<u2").tolist() == [
        *reference_token_ids(WORD_BPE, short_texts[700]),
        2,
    ]
    assert dictionary.dict_id() and len(frame) < len(zstandard.compress(data))
    assert [row.n_tokens for row in store.read("doc_id = 700").collect()] == [
        len(data) // 2
    ]


def test_store_rejects_overwrite_and_mismatched_dictionary(spark, store, tmp_path):
    with pytest.raises(FileExistsError):
        TokenStore.write(
            documents(spark, ["a"]), str(tmp_path), tokenizer_path(WORD_BPE), 2
        )
    (tmp_path / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="not the one"):
        TokenStore(spark, str(tmp_path))
