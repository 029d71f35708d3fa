"""Vectorized tokenization and hashing of words and word n-grams over batches of text."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from reelsift.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    lengths_to_offsets,
    mix_bits,
    ranges,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Two definitions of a word. Both treat all non-ASCII characters as word characters.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def bytes_to_string_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from `data`, split at `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def byte_class_mask(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that match a `byte_class` table."""
    return np.frombuffer(data.translate(table), dtype=bool)


def code_points(texts: Sequence[str]) -> RaggedArray:
    """Return the Unicode code points of each text."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")
    return RaggedArray(points, lengths_to_offsets([len(text) for text in texts]))


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words, with ASCII letters lowercased.

    Word `i` is `data[starts[i]:ends[i]]`, and text `j` has the words `bounds[j]:bounds[j + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, word_bytes: bytes) -> Self:
        """Tokenize `texts` into maximal runs of bytes in the `word_bytes` class."""
        data, text_offsets = utf8_bytes(texts)
        in_word = np.pad(byte_class_mask(data, word_bytes), 1)
        before, after = in_word[:-1], in_word[1:]
        is_boundary = before != after
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & after)
        ends = np.flatnonzero(is_boundary & before)
        return cls(data.lower(), starts, ends, np.searchsorted(starts, text_offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return bytes_to_string_array(self.data, offsets).take(
            2 * np.arange(len(self.starts))
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from its length and content, in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix_bits(
                mix_bits(chunks) + remaining.astype(np.uint64) * GOLDEN_RATIO_64
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        tail_counts = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + 8 * ranges(np.ones_like(long_words), tail_counts),
            self.ends[word_idx],
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes


def window_hashes(
    word_hashes: np.ndarray, lengths: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams starting at each word, for each n in ascending `lengths`.

    Windows cross text boundaries and are padded past the last word.
    """
    rolling_hashes = np.zeros(len(word_hashes), dtype=np.uint64)
    for offset in range(max(lengths, default=0)):
        shifted_hashes = word_hashes[offset:]
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes[: len(shifted_hashes)] += shifted_hashes
        if offset + 1 in lengths:
            yield mix_bits(rolling_hashes)
