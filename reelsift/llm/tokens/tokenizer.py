"""A batch tokenizer that deduplicates words before passing them to the `tokenizers` library.

Texts are split into chunks only at boundaries where the tokenizer is guaranteed to split too. The
library processes a batch's distinct chunks, about a tenth of the total, and Arrow copies the results
to every occurrence. Tokenizers not known to be safe for chunking fall back to full texts.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelsift.llm.arrays import RaggedArray, list_array, find_run_offsets
from reelsift.llm.batches import iter_slices
from reelsift.llm.words import (
    byte_class,
    bytes_to_string_array,
    byte_class_mask,
    utf8_bytes,
)

# Larger batches have a lower proportion of distinct words, so they deduplicate better.
BATCH_BYTES = 32 * 2**20
# Keep calls small: the library uses over 100 bytes of memory per input byte.
_CALL_BYTES = 2**12

# Tokenizer pipeline steps that never cross the chunk boundaries from `_find_chunk_offsets`.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPLIT_KEEPING_SPACE = [{**_BYTE_LEVEL, "use_regex": True}]
_SPLIT_DROPPING_SPACE = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]

_LETTER = byte_class(rb"[A-Za-z]")
_ASCII_NON_LETTER = byte_class(rb"[^A-Za-z\x80-\xFF]")
_BLANK = byte_class(rb"[ \t\n]")
# In UTF-8, all Unicode whitespace starts with a control byte, a space, or C2, E1, E2 or E3.
_VISIBLE_LEAD_BYTE = byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _allows_chunks(config: dict) -> bool:
    normalizers = _get_stage_steps(config["normalizer"], "normalizers")
    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    if any(
        token["rstrip"] or " " in token["content"] for token in config["added_tokens"]
    ):
        return False
    if pre_tokenizers == _SPLIT_KEEPING_SPACE:
        return not normalizers
    return (
        pre_tokenizers == _SPLIT_DROPPING_SPACE
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and not any(token["normalized"] for token in config["added_tokens"])
    )


def _find_chunk_offsets(
    data: bytes, text_offsets: np.ndarray, added_tokens: Iterable[str]
) -> np.ndarray:
    """Find boundaries after ASCII letter runs and before whitespace preceding a visible character.

    Added tokens stay attached to adjacent characters, which can affect how they match.
    """
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = (
        byte_class_mask(data, _LETTER)[:-1]
        & byte_class_mask(data, _ASCII_NON_LETTER)[1:]
    )
    is_boundary[:-2] |= (
        byte_class_mask(data, _BLANK)[:-1]
        & byte_class_mask(data, _VISIBLE_LEAD_BYTE)[1:]
    )
    # Do not split off a text's final whitespace byte, regardless of how the next text starts.
    is_boundary[text_offsets - 1] = False
    for token in map(str.encode, added_tokens):
        start = -1
        while (start := data.find(token, start + 1)) >= 0:
            is_boundary[max(start - 1, 0) : start + len(token) + 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class BatchTokenizer:
    """Matches `tokenizers` on full texts, with no special token insertion, padding or truncation.

    As in the library, a special token's literal string in the input is encoded as that token.
    """

    def __init__(self, tokenizer_json: str):
        # A Spark task has one core, but by default the library starts a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_padding()
        self._library.no_truncation()
        config = json.loads(tokenizer_json)
        self._allows_chunks = _allows_chunks(config)
        self._added = {token["content"]: token for token in config["added_tokens"]}

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._library.get_vocab().values())

    def encode(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Return each text's token ids, as one ragged array per slice from `iter_slices`."""
        return _concatenate_chunks(
            *self._per_distinct_chunk(texts, self._encode_chunks)
        )

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.Array, Iterator[RaggedArray]]:
        """Return a batch's distinct pre-tokens and dictionary indices per `iter_slices` slice.

        A pre-token is a span of text that the model tokenizes independently of its context.
        Plain words are already pre-tokens and are returned as is, including the leading space.
        """
        split = self._splitter()

        def split_chunks(chunks: pa.Array, are_words: bool) -> pa.ListArray:
            if are_words:
                return list_array(chunks, np.arange(len(chunks) + 1))
            return pa.array(map(split, _to_string_list(chunks)), pa.list_(pa.string()))

        pre_tokens, index_slices = self._per_distinct_chunk(texts, split_chunks)
        encoded = pre_tokens.flatten().dictionary_encode()
        pre_token_indices = pa.ListArray.from_arrays(
            pre_tokens.offsets, encoded.indices
        )
        return encoded.dictionary, _concatenate_chunks(pre_token_indices, index_slices)

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of subword tokens in each pre-token."""
        tokenize = self._library.model.tokenize
        is_word = self._is_word(pre_tokens)
        piece_counts = np.zeros(len(pre_tokens), dtype=np.int64)
        piece_counts[~is_word] = [
            1 if pre_token in self._added else len(tokenize(pre_token))
            for pre_token in _to_string_list(pre_tokens.filter(~is_word))
        ]
        words = pre_tokens.filter(is_word)
        word_indices = np.flatnonzero(is_word)
        for word_slice in iter_slices(words, _CALL_BYTES):
            piece_counts[word_indices[word_slice]] = self._encode_chunks(
                words[word_slice], True
            ).value_lengths()
        return piece_counts

    def _is_word(self, chunks: pa.Array) -> np.ndarray:
        """Flag plain words (a space, then letters). Library pre-tokens never contain a space."""
        is_word = pc.match_substring_regex(chunks, r"^ \p{L}+$")
        return is_word.to_numpy(zero_copy_only=False) & self._allows_chunks

    def _encode_chunks(self, chunks: pa.Array, are_words: bool) -> pa.ListArray:
        """Return each chunk's token ids. Words encode twice as fast when joined into one text."""
        if are_words:
            joined = self._library.encode(
                utf8_bytes(chunks)[0].decode(), add_special_tokens=False
            )
            offsets = find_run_offsets(np.array(joined.word_ids))
            if len(offsets) == len(chunks) + 1:
                return list_array(np.array(joined.ids, np.uint32), offsets)
        encodings = self._library.encode_batch_fast(
            _to_string_list(chunks), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def _splitter(self) -> Callable[[str], list[str]]:
        """Build a function that extracts added tokens, then normalizes and pre-tokenizes."""
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        unsupported_flags = [
            "lstrip",
            "rstrip",
            "single_word",
            *["normalized"] * bool(normalizer),
        ]
        if not pre_tokenizer or any(
            token[flag] for token in self._added.values() for flag in unsupported_flags
        ):
            raise ValueError(
                "Pre-tokens need a pre-tokenizer, and added tokens that match as is."
            )
        longest_first = sorted(self._added, key=len, reverse=True)
        added_token_pattern = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )

        def split(chunk: str) -> list[str]:
            pre_tokens = []
            for part in added_token_pattern.split(chunk):
                if part in self._added:
                    pre_tokens.append(part)
                elif part:
                    normalized = normalizer.normalize_str(part) if normalizer else part
                    pre_tokens += [
                        pre_token
                        for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    ]
            return pre_tokens

        return split

    def _chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into a list of chunks."""
        data, text_offsets = utf8_bytes(texts)
        if self._allows_chunks:
            chunk_offsets = _find_chunk_offsets(data, text_offsets, self._added)
        else:
            chunk_offsets = np.unique(text_offsets)
        chunks = bytes_to_string_array(data, chunk_offsets).cast(pa.string())
        return list_array(chunks, np.searchsorted(chunk_offsets, text_offsets))

    def _coded_chunks(self, texts: pa.Array) -> tuple[pa.Array, list[RaggedArray]]:
        """Dictionary-encode a batch's chunks, returning distinct chunks and per-slice indices."""
        chunk_lists = [
            self._chunks(texts[row_slice]) for row_slice in iter_slices(texts)
        ]
        encoded = pa.chunked_array(
            [chunks.values for chunks in chunk_lists], pa.string()
        ).dictionary_encode()
        # All encoded arrays share one dictionary, but slices with no text produce no array.
        distinct_chunks = (
            encoded.chunk(0).dictionary if len(encoded) else pa.array([], pa.string())
        )
        indices = pa.chunked_array(
            [array.indices for array in encoded.chunks], pa.int32()
        )
        index_slices = []
        for chunks in chunk_lists:
            index_slices.append(
                RaggedArray(
                    indices[: len(chunks.values)].to_numpy(), np.array(chunks.offsets)
                )
            )
            indices = indices[len(chunks.values) :]
        return distinct_chunks, index_slices

    def _per_distinct_chunk(
        self, texts: pa.Array, func: Callable[[pa.Array, bool], pa.ListArray]
    ) -> tuple[pa.ListArray, list[RaggedArray]]:
        """Apply `func` to the distinct chunks; return the results and per-slice indices into them.

        Most chunks are plain words (a space, then letters), which are almost always a single
        pre-token. The second argument to `func` indicates whether its chunks are plain words.
        """
        distinct_chunks, index_slices = self._coded_chunks(texts)
        is_word = self._is_word(distinct_chunks)

        results = [func(distinct_chunks[:0], False)]
        for are_words in (False, True):
            group = distinct_chunks.filter(is_word == are_words)
            for chunk_slice in iter_slices(group, _CALL_BYTES):
                results.append(func(group[chunk_slice], are_words))

        result_indices = np.argsort(np.argsort(is_word, kind="stable")).astype(np.int32)
        return pa.concat_arrays(results), [
            RaggedArray(result_indices[indices], offsets)
            for indices, offsets in index_slices
        ]


def _to_string_list(texts: pa.Array) -> list[str]:
    """Convert to a list of strings via NumPy, which is several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def _concatenate_chunks(
    chunk_results: pa.ListArray, index_slices: list[RaggedArray]
) -> Iterator[RaggedArray]:
    """Concatenate the per-chunk results for each text."""
    for indices in index_slices:
        gathered = chunk_results.take(indices.values)
        yield RaggedArray(
            gathered.values.to_numpy(), gathered.offsets.to_numpy()[indices.bounds]
        )
