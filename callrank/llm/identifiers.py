"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

# Text that does not match this pattern contains no identifiers.
PREFILTER_PATTERN = r"@[A-Za-z0-9-]|[0-9]\.[0-9]+\.[0-9]|[0-9]([ -]?[0-9]){12}|\+[0-9]"


class Span(NamedTuple):
    """A span of text in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = [int(digit) for digit in reversed(_extract_digits(text))]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return 13 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


# The email and IP patterns also consume incomplete candidates, which their validators reject.
# Otherwise the regex would retry and fail at each character of the candidate, in quadratic time.
_DETECTORS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
KINDS = tuple(_DETECTORS)


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, ordered by kind, then start.

    Spans of the same kind never overlap, but spans of different kinds may.
    """
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _DETECTORS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def canonical_entity(text: str, span: Span) -> str:
    """Return a canonical key for an identifier, shared by all its formatting variants."""
    raw_value = text[span.start : span.end]
    value = (
        _extract_digits(raw_value)
        if span.kind in ("card", "phone")
        else raw_value.lower()
    )
    return f"{span.kind}:{value}"
