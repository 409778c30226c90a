"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow.compute as pc

from reelmood.llm.units import Texts


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class Pattern(NamedTuple):
    """A regex (``form``), a match validator, and an optional ``lead`` regex for a long prefix.

    If the pattern fails at the start of the prefix, it fails at every position within it. The
    prefix is then skipped in one step, which keeps the search linear.
    """

    form: str
    is_valid: Callable[[str], bool]
    lead: str = ""


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


PATTERNS = {
    "email": Pattern(
        r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool, lead=r"[A-Za-z0-9._%+-]+"
    ),
    "ip": Pattern(r"(?:\.[0-9]+){3}", _is_ip, lead=r"[0-9]+"),
    "card": Pattern(r"[0-9](?:[ -]?[0-9])+", _is_card),
    "phone": Pattern(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}


def find_pattern_spans(texts: Texts) -> list[list[Span]]:
    """Return the valid matches in each text, sorted by start and then by ``PATTERNS`` order.

    Matches of the same kind are found left to right and do not overlap. A match that fails
    validation is dropped without searching for a shorter one.
    """
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, is_valid, prefix) in PATTERNS.items():
        regex = re.compile(f"{prefix}({pattern})?" if prefix else f"({pattern})")
        # Prefilter with Arrow: it is much faster than Python's re, but only reports which texts match.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefix + pattern)
        ).to_pylist():
            matches = regex.finditer(texts[row].as_py())
            spans_by_row[row] += [
                Span(kind, *m.span()) for m in matches if m[1] and is_valid(m[0])
            ]
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]
