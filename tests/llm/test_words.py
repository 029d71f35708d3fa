"""Tests for batch word splitting and hashing, using regular expressions as the reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsift.llm.batches import iter_slices
from reelsift.llm.words import ALPHANUMERIC, NON_SPACE, Words

TEXTS = st.lists(st.none() | st.text("aAb1 \n,é\0 ", max_size=40), max_size=8)
PATTERNS = {
    NON_SPACE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(database=None, deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_words_match_regex_and_hash_consistently_without_collisions(texts, word_bytes):
    words = Words.find(pa.array(["skipped", *texts])[1:], word_bytes)
    expected = [
        re.findall(PATTERNS[word_bytes], (text or "").replace("A", "a"))
        for text in texts
    ]
    flattened = [word for matches in expected for word in matches]
    assert words.counts().tolist() == list(map(len, expected))
    assert words.spellings().to_pylist() == flattened
    assert (
        len(set(zip(flattened, words.hashes())))
        == len(set(flattened))
        == len(set(words.hashes()))
    )


def test_hash_depends_on_every_byte_and_its_position():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(Words.find(pa.array(variants), NON_SPACE).hashes())) == len(variants)


def test_iter_slices_limits_bytes_without_splitting_texts():
    texts = pa.array(["a" * 4] * 5 + ["b" * 100, "", "c"])
    assert [len(texts[row_slice]) for row_slice in iter_slices(texts, 10)] == [
        3,
        2,
        1,
        2,
    ]
    assert not list(iter_slices(texts[:0]))
