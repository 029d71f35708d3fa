"""Tag PII spans using a conditional random field over word-shape features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from reelsift.functions.columns import named
from reelsift.llm.batches import sanitize_text
from reelsift.llm.frames import hash_sample
from reelsift.llm.pii.crf import LinearChainCrf
from reelsift.llm.pii.patterns import KINDS, Span, is_plausible
from reelsift.llm.pii.shapes import (
    FEATURE_COUNT,
    CandidateRegions,
    find_candidate_regions,
)

MAX_EXAMPLES = 20_000
MAX_EXAMPLE_CHARS = 2_000

# BIO encoding: 0 is outside any span; kind k uses 2k + 1 (begin) and 2k + 2 (inside).
_LABEL_COUNT = 1 + 2 * len(KINDS)


@dataclass(frozen=True)
class SpanTagger:
    """Detects PII in the formats seen during training."""

    crf: LinearChainCrf

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text: str = "text",
        spans: str = "spans",
        max_examples: int = MAX_EXAMPLES,
        max_chars: int = MAX_EXAMPLE_CHARS,
    ) -> Self:
        """Train on short texts, each with an array of (kind, start, end) spans in code points.

        Uses a deterministic sample of up to `max_examples` distinct rows with at most `max_chars`
        characters. A null array means no spans, and spans of unknown kinds are ignored.
        A tagger trained on no examples detects nothing.
        """
        df = labelled_df.select(
            sanitize_text(text).alias("text"), named(spans).alias("spans")
        )
        df = df.filter(length("text") <= max_chars).distinct()
        examples = (
            hash_sample(df, ["text", "spans"], max_examples).toArrow().to_pydict()
        )
        regions = find_candidate_regions(examples["text"])
        labels = _labels(regions, examples["spans"])
        shape = (FEATURE_COUNT, _LABEL_COUNT)
        return cls(LinearChainCrf.fit(regions.features, labels, regions.bounds, shape))

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's Viterbi-decoded spans, keeping only those plausible for their kind."""
        regions = find_candidate_regions(texts)
        labels = self.crf.decode(regions.features, regions.bounds)
        kinds = (labels - 1) // 2
        is_continuation = np.append(
            (labels % 2 == 0) & (kinds == np.roll(kinds, 1)), False
        )
        is_continuation[regions.bounds] = False
        run_offsets = np.flatnonzero(~is_continuation)

        spans_by_text = [[] for _ in texts]
        for run in np.flatnonzero(labels[run_offsets[:-1]] % 2):
            first = run_offsets[run]
            last = run_offsets[run + 1] - 1
            kind = KINDS[kinds[first]]
            text_id = regions.texts[first]
            start = int(regions.starts[first])
            end = int(regions.ends[last])
            if is_plausible(kind, texts[text_id][start:end]):
                spans_by_text[text_id].append(Span(kind, start, end))
        return spans_by_text


def _labels(
    regions: CandidateRegions, spans_by_text: list[list[dict] | None]
) -> np.ndarray:
    labels = np.zeros(len(regions.texts), dtype=np.intp)
    token_offsets = np.searchsorted(regions.texts, np.arange(len(spans_by_text) + 1))
    for low, high, spans in zip(token_offsets, token_offsets[1:], spans_by_text):
        for span in filter(_is_valid_span, spans or []):
            first = low + np.searchsorted(
                regions.ends[low:high], span["start"], "right"
            )
            end = low + np.searchsorted(regions.starts[low:high], span["end"], "left")
            if first < end:
                labels[first:end] = 2 * KINDS.index(span["kind"]) + 2
                labels[first] -= 1
    return labels


def _is_valid_span(span: dict | None) -> bool:
    return (
        bool(span)
        and span["kind"] in KINDS
        and None not in (span["start"], span["end"])
    )
