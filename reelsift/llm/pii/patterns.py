"""Linear-time regex detection of PII in standard formats."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_PATTERNS = {
    # The lookbehind avoids retrying the match at every position in a long run of digits.
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGITS = re.compile("[0-9]+")
_AT = re.compile(r"@|\bat\b", re.IGNORECASE)
_DOT = re.compile(r"\.|\bdot\b", re.IGNORECASE)


class Span(NamedTuple):
    """A PII span with offsets in code points; `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping implausible ones."""
    spans = list(_find_emails(text))
    for kind, pattern in _NUMBER_PATTERNS.items():
        matches = (
            match for match in pattern.finditer(text) if is_plausible(kind, match[0])
        )
        spans += [Span(kind, *match.span()) for match in matches]
    return spans


def is_plausible(kind: str, value: str) -> bool:
    """Return whether `value` is structurally valid for `kind`, regardless of separator style."""
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    match kind:
        case "ip":
            parts = [group.lstrip("0").zfill(3) for group in groups]
            return len(parts) == 4 and all(
                len(part) == 3 and part <= "255" for part in parts
            )
        case "card":
            return 13 <= len(digits) <= 19 and passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15
        case _:
            local_part, *domain = _AT.split(value, maxsplit=1)
            parts = [local_part, *_DOT.split("".join(domain))]
            return len(parts) >= 3 and all(
                any(map(str.isalnum, part)) for part in parts
            )


def passes_luhn(digits: str) -> bool:
    """Validate a card number's Luhn checksum, which doubles every second digit from the right."""
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning backwards from each "@" to avoid checking ordinary words."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < match.start():
            yield Span("email", start, match.end())
            min_start = match.end()
        else:
            min_start = match.start()
