"""Rule-based PII detection using regular expressions and validators."""

from __future__ import annotations

from typing import NamedTuple

import regex

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# A match that fails at the start of a character run also fails at every later offset, so (*SKIP) avoids retrying them.
PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), is_card),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation, ordered by kind, then start."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
