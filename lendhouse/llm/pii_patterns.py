"""High-confidence PII detection using regex patterns and validation checks. Each search runs in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A labelled character range from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by start and then in BASE_KINDS order.

    IPv4 octets must be at most 255, card numbers must have 14 to 19 digits and pass the Luhn check, and
    international phone numbers must have 10 to 15 digits. Substrings of an invalid match are not retried.
    """
    spans = [
        *_find_emails(text),
        *(
            Span("ip", *match.span())
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        *(
            Span("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        *(
            Span("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning backwards from each '@'. A forward search would be quadratic on long words."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = match.start()
        if start < match.start():
            yield Span("email", start, match.end())
            min_start = match.end()


def _extract_digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def _is_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _is_card(digits: str) -> bool:
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
