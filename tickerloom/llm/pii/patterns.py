"""Rule-based PII detection using regexes and validation checks: email and IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind does not affect the matches. It avoids retrying at every position in a long run of digits.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled range of code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping those that fail validation.

    Spans are sorted by start offset, then in ``BASE_KINDS`` order. Spans of different kinds may overlap. Runs in
    linear time.
    """
    spans = [
        *_find_emails(text),
        *(
            Span("ip", *match.span())
            for match in _IP_PATTERN.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        *(
            Span("card", *match.span())
            for match in _CARD_PATTERN.finditer(text)
            if _is_card_number(_digits(match[0]))
        ),
        *(
            Span("phone", *match.span())
            for match in _PHONE_PATTERN.finditer(text)
            if 10 <= len(_digits(match[0])) <= 15
        ),
    ]
    return sorted(spans, key=lambda span: span.start)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by scanning outwards from each @, since a left-to-right search is quadratic on long words."""
    min_start = 0
    for domain_match in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain_match.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        has_local_part = start < domain_match.start()
        if has_local_part:
            yield Span("email", start, domain_match.end())
        min_start = domain_match.end() if has_local_part else domain_match.start() + 1


def _is_octet(part: str) -> bool:
    significant_digits = part.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _is_card_number(digits: str) -> bool:
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)
