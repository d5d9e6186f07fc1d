"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from typing import NamedTuple

import regex

# (*SKIP) skips a whole run of characters once a match fails at its start, since any later start in
# the run must also fail. This keeps the search linear without changing the matches.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_PREFILTER_CHARS = {
    "email": "@",
    "ip": "0123456789",
    "card": "0123456789",
    "phone": "+",
}

KINDS = tuple(_PATTERNS)


class Span(NamedTuple):
    """A labelled text span, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, checksums: bool = True) -> list[Span]:
    """Return each kind's plausible leftmost, non-overlapping matches, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if any(char in text for char in _PREFILTER_CHARS[kind])
        for match in pattern.finditer(text)
        if is_plausible(kind, match[0], checksums)
    ]


def is_plausible(kind: str, candidate: str, checksums: bool = True) -> bool:
    """Return whether ``candidate`` has the structure and digits of its kind, in any formatting."""
    digit_groups = regex.findall("[0-9]+", candidate)
    digits = "".join(digit_groups)
    if kind == "ip":
        # Four significant digits suffice for the range check, and int() rejects very long strings.
        return len(digit_groups) == 4 and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in digit_groups
        )
    if kind == "card":
        return 13 <= len(digits) <= 19 and (not checksums or _passes_luhn(digits))
    if kind == "phone":
        return 9 <= len(digits) <= 15 and candidate != digits
    return bool(regex.search(r"(?i).(?:@|\Wat\W).", candidate))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
