"""Detect and redact PII in text: email addresses, IP addresses, card numbers and phone numbers."""

from reelsift.llm.pii.detection import find_personal_data, redact_personal_data
from reelsift.llm.pii.examples import labelled_examples
from reelsift.llm.pii.patterns import KINDS
from reelsift.llm.pii.tagger import SpanTagger

__all__ = [
    "KINDS",
    "SpanTagger",
    "find_personal_data",
    "labelled_examples",
    "redact_personal_data",
]
