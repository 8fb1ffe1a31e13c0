"""Detect emails, IP addresses, card numbers and phone numbers using regex patterns and digit validation."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip(match: re.Match) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match[0].split(".")
    )


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Maps each kind to (required character, pattern, validator). The first two patterns also match incomplete
# candidates. This consumes them in one pass, where the search would otherwise retry from each character.
_PATTERNS = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?",
        lambda match: match[1],
    ),
    "ip": (
        "[0-9]",
        r"[0-9]++((?:\.[0-9]++){3})?",
        lambda match: match[1] and _is_ip(match),
    ),
    "card": ("[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": (
        r"\+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}

PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. A match that fails validation is dropped entirely."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _PATTERNS.items()
        if re.search(required_char, text)
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
