"""Tokenization and word-shape feature extraction for the PII tagger.

A token is a run of letters, a run of digits or any other non-whitespace character. Its shape
encodes its case, digit count or symbol, and whether it is adjacent to the previous token. Only a
few keywords, which indicate whether "at" and "dot" are part of an address, get their own shapes.

Every kind of PII contains an anchor: a digit, an "@" or the word "dot". Tokens more than
`ANCHOR_RADIUS` tokens from every anchor are always treated as outside any span. This splits each
token sequence into short, independent candidate regions that can be decoded in parallel.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from reelsift.llm.arrays import interval_mask, offsets_to_row_indices, find_run_offsets
from reelsift.llm.words import code_points

ANCHOR_RADIUS = 10

_SYMBOLS = ".-+@()[]{}_/,:$%"
_KEYWORDS = ("at", "dot", "com", "org", "net", "edu", "gov", "the")
_MAX_DIGITS = 20
_SHAPES = [
    *["edge", "lower", "upper", "sign", *_SYMBOLS, *_KEYWORDS, "above 255"],
    *(f"{length} digits" for length in range(1, _MAX_DIGITS + 1)),
    *(f"{length} digits from 0" for length in range(1, _MAX_DIGITS + 1)),
]
_SHAPE_IDS = {name: shape_id for shape_id, name in enumerate(_SHAPES)}
# Each shape has two codes: with and without preceding whitespace.
_CODE_COUNT = 2 * len(_SHAPES)

# Each template lists the relative token offsets whose shapes are combined into one feature.
_FEATURE_TEMPLATES = [
    *((offset,) for offset in range(-5, 6)),
    (-2, -1),
    (-1, 0),
    (0, 1),
    (1, 2),
    (1, 3),
]
FEATURE_COUNT = sum(_CODE_COUNT ** len(offsets) for offsets in _FEATURE_TEMPLATES)

_SPACE, _SIGN, _LETTER, _DIGIT = range(4)


def _classify_character(character: str) -> tuple[int, int]:
    """Return a character's class and the shape ID of a token that starts with it."""
    if "0" <= character <= "9":
        return _DIGIT, _SHAPE_IDS["1 digits from 0" if character == "0" else "1 digits"]
    if character.isalpha():
        return _LETTER, _SHAPE_IDS["upper" if character.isupper() else "lower"]
    shape = _SHAPE_IDS[character if character in _SYMBOLS else "sign"]
    return _SPACE if character.isspace() else _SIGN, shape


# The lookup tables end at the first Hiragana letter; all higher code points are treated as letters.
_CLASS_OF, _SHAPE_OF = np.array(
    [_classify_character(chr(point)) for point in range(0x3042)], np.uint8
).T


class CandidateRegions(NamedTuple):
    """Tokens near anchors. Region `i` consists of tokens `bounds[i]:bounds[i + 1]`."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    bounds: np.ndarray


def find_candidate_regions(texts: Sequence[str]) -> CandidateRegions:
    """Tokenize full texts and extract features for every token that could be part of a PII span."""
    points, text_offsets = code_points(texts)
    starts, ends, shapes = _tokens(points, text_offsets)
    token_offsets = np.searchsorted(starts, text_offsets)
    token_text_ids = offsets_to_row_indices(token_offsets)

    is_anchor = (shapes >= _SHAPE_IDS["above 255"]) | np.isin(
        shapes, [_SHAPE_IDS["@"], _SHAPE_IDS["dot"]]
    )
    anchors = np.flatnonzero(is_anchor)
    low = np.maximum(anchors - ANCHOR_RADIUS, token_offsets[token_text_ids[anchors]])
    high = np.minimum(
        anchors + ANCHOR_RADIUS + 1, token_offsets[token_text_ids[anchors] + 1]
    )
    candidates = np.flatnonzero(interval_mask(len(starts), low, high))
    text_ids = token_text_ids[candidates]
    first = token_offsets[text_ids]
    end = token_offsets[text_ids + 1]

    def get_shape_codes(offset: int) -> np.ndarray:
        tokens = np.clip(candidates + offset, first, end - 1)
        is_adjacent = (tokens > first) & (ends[tokens - 1] == starts[tokens])
        codes = 2 * shapes[tokens].astype(np.int32) + is_adjacent
        return np.where(
            tokens == candidates + offset, codes, np.int32(_SHAPE_IDS["edge"])
        )

    features = _extract_features(
        {offset: get_shape_codes(offset) for offset in set().union(*_FEATURE_TEMPLATES)}
    )
    # The text ID and (token index - position in `candidates`) are both constant within a region.
    bounds = find_run_offsets(candidates - np.arange(len(candidates)) + text_ids)
    text_starts = text_offsets[text_ids]
    return CandidateRegions(
        text_ids,
        starts[candidates] - text_starts,
        ends[candidates] - text_starts,
        features,
        bounds,
    )


def _extract_features(codes: dict[int, np.ndarray]) -> np.ndarray:
    """Return the active feature ID for each token and template."""
    columns, base_id = [], 0
    for offsets in _FEATURE_TEMPLATES:
        combined = sum(
            codes[offset] * _CODE_COUNT**i for i, offset in enumerate(offsets)
        )
        columns.append(base_id + combined)
        base_id += _CODE_COUNT ** len(offsets)
    return np.column_stack(columns)


def _tokens(points: np.ndarray, text_offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the start offset, end offset and shape ID of every token."""
    classes = np.pad(_CLASS_OF.take(points, mode="clip"), 1)
    prev_classes = classes[:-1]
    next_classes = classes[1:]
    is_boundary = (prev_classes != next_classes) | (next_classes == _SIGN)
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & (next_classes != _SPACE))
    ends = np.flatnonzero(is_boundary & (prev_classes != _SPACE))
    shapes = _SHAPE_OF.take(points[starts], mode="clip")

    numeric_tokens = np.flatnonzero(next_classes[starts] == _DIGIT)
    extra_digits = (
        np.minimum(ends[numeric_tokens] - starts[numeric_tokens], _MAX_DIGITS) - 1
    )
    shapes[numeric_tokens] += extra_digits.astype(np.uint8)

    short_tokens = np.flatnonzero(np.isin(ends - starts, [2, 3]))
    strings = _short_token_strings(points, starts[short_tokens], ends[short_tokens])
    for keyword in _KEYWORDS:
        shapes[short_tokens[strings == keyword]] = _SHAPE_IDS[keyword]
    shapes[
        short_tokens[
            (shapes[short_tokens] == _SHAPE_IDS["3 digits"]) & (strings > "255")
        ]
    ] = _SHAPE_IDS["above 255"]
    return starts, ends, shapes


def _short_token_strings(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Convert tokens of up to three letters or digits to strings, lowercasing A-Z."""
    positions = starts[:, None] + np.arange(3)
    chars = (points.take(positions, mode="clip") | 0x20) * (positions < ends[:, None])
    return chars.astype("<u4").view("<U3").reshape(-1)
