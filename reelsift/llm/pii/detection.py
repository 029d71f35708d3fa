"""Detect and redact PII in a DataFrame's text column in a single pass, without a shuffle."""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from reelsift.functions.columns import named
from reelsift.llm.batches import apply_text_udf, with_struct_fields
from reelsift.llm.pii.crf import LinearChainCrf
from reelsift.llm.pii.patterns import KINDS, Span, find_pattern_spans
from reelsift.llm.pii.tagger import SpanTagger

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_DETECTION_SCHEMA = pa.schema({"personal_data": pa.list_(_SPAN_TYPE)})
_REDACTED_SCHEMA = pa.schema({"text": pa.string()})


def find_personal_data(
    docs: DataFrame, tagger: SpanTagger, text: str = "text"
) -> DataFrame:
    """Add or replace `personal_data`, an array of (kind, start, end, by_pattern) spans.

    The array holds all regex matches plus any tagger spans that do not overlap them, sorted by
    `KINDS` order and then by start. Offsets are in code points. Each row's full text is processed
    independently. Null text produces an empty array.
    """
    detect = _build_detector(docs.sparkSession, tagger)

    def detect_batch(texts: pa.Array) -> tuple:
        return (list(detect(texts.to_pylist())),)

    return with_struct_fields(
        docs,
        apply_text_udf(text, detect_batch, _DETECTION_SCHEMA, "find_personal_data"),
    )


def redact_personal_data(
    docs: DataFrame, tagger: SpanTagger, text: str = "text"
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder such as "[EMAIL]".

    Overlapping spans are merged and use the first span's kind. Nulls are preserved.
    """
    detect = _build_detector(docs.sparkSession, tagger)

    def redact_batch(batch: pa.Array) -> tuple:
        texts = batch.to_pylist()
        return (list(map(_redact_spans, texts, detect(texts))),)

    redacted = apply_text_udf(
        text, redact_batch, _REDACTED_SCHEMA, "redact_personal_data"
    )["text"]
    return docs.withColumn(text, when(named(text).isNotNull(), redacted))


def _build_detector(
    spark: SparkSession, tagger: SpanTagger
) -> Callable[[list[str]], Iterator[list]]:
    """Broadcast the fixed-size model (a few MB) and return an executor-side span detector."""
    broadcast_params = spark.sparkContext.broadcast(
        (tagger.crf.weights, tagger.crf.transitions)
    )

    def detect(texts: list[str]) -> Iterator[list[tuple]]:
        predictions = SpanTagger(LinearChainCrf(*broadcast_params.value)).tag(texts)
        for text, candidates in zip(texts, predictions):
            matches = find_pattern_spans(text)
            spans = [(*span, True) for span in matches]
            spans += [
                (*span, False)
                for span in _filter_overlapping_spans(matches, candidates)
            ]
            yield sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))

    return detect


def _filter_overlapping_spans(
    matches: list[Span], candidates: list[Span]
) -> Iterator[Span]:
    matches = sorted(matches, key=attrgetter("start"))
    running_max_end = list(accumulate((span.end for span in matches), max, initial=0))
    for span in candidates:
        if (
            running_max_end[bisect_left(matches, span.end, key=attrgetter("start"))]
            <= span.start
        ):
            yield span


def _redact_spans(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
