"""Tokenise a batch of texts and build the features and edges used for PII tagging.

A token is a run of letters and digits, joined across a single ``.``, ``-``, ``_`` or ``@``. It is a
candidate if it contains an uppercase letter, a digit or an ``@``, or follows ``:`` or ``=``. All
other tokens are non-PII by definition and are only used as context.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from functools import cache, reduce

import numpy as np

from reelmood.functions.batches import lengths_to_offsets
from reelmood.llm.pii_patterns import Span
from reelmood.llm.skip_chain import Graph
from reelmood.llm.units import Texts, factorize, concat_ranges, mix64

# Character class bit flags: a token or gap is described by a bitmask of the classes it contains.
LETTER, CAPITAL, DIGIT, AT, DASH, DOT, SPACE, BRACKET, BREAK, ASSIGN, COMMA, OTHER = (
    1 << bit for bit in range(12)
)
SEPARATOR_KINDS = {
    "@": AT,
    "-_": DASH,
    ".": DOT,
    " \t\N{NO-BREAK SPACE}": SPACE,
    "()": BRACKET,
    "\n\r!?": BREAK,
    ":=": ASSIGN,
    ",;": COMMA,
}
COMBINING_ACCENTS = slice(0x300, 0x370)

# Shorter words and numbers repeat by chance, so they get no skip edges.
MIN_LINKED_LETTERS = 3
MIN_LINKED_DIGITS = 5
LONG_TOKEN_LENGTH = 24

# Pad texts with three caseless single-letter tokens so context windows never cross text boundaries.
_TEXT_SEPARATOR = "\n" + "\N{LATIN LETTER DENTAL CLICK}\n" * 3
_POSITION_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 63, size=64, dtype=np.uint64) * 2 + 1
)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return character class and lowercase lookup tables, indexed by code point."""
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = lower.view("U1")
    kinds = np.full(len(lower), OTHER, np.uint16)
    kinds[np.strings.isalpha(characters)] = kinds[COMBINING_ACCENTS] = LETTER
    kinds[np.strings.isupper(characters)] = CAPITAL
    kinds[np.strings.isdecimal(characters)] = DIGIT
    for separators, kind in SEPARATOR_KINDS.items():
        kinds[[ord(char) for char in separators]] = kind
    lower[kinds == CAPITAL] = [
        ord(char.lower()[0]) for char in characters[kinds == CAPITAL]
    ]
    return kinds, lower


class Tokens:
    """Tokens of a batch of concatenated texts. Labels and graphs cover only candidate tokens."""

    def __init__(self, texts: Texts) -> None:
        strings = texts.fill_null("").to_pylist()
        self._origins = lengths_to_offsets(
            [len(text) + len(_TEXT_SEPARATOR) for text in strings]
        ) + len(_TEXT_SEPARATOR)
        code_points = np.frombuffer(
            _TEXT_SEPARATOR.join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        kind_table, lower_table = _character_tables()
        kinds = kind_table.take(code_points)
        is_alnum = kinds <= DIGIT
        in_token = is_alnum | (kinds <= DOT) & np.roll(is_alnum, 1) & np.roll(
            is_alnum, -1
        )
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        kind_masks = np.bitwise_or.reduceat(kinds, boundaries)
        self._shapes = kind_masks[::2] << 1 | (kinds[starts] == CAPITAL)
        self._gaps = kind_masks[1::2]

        connector_tokens = (
            np.searchsorted(starts, np.flatnonzero(in_token > is_alnum)) - 1
        )
        self._joints = np.bincount(connector_tokens, minlength=len(starts))
        self._lengths = ends - starts - self._joints
        positions = concat_ranges(np.zeros_like(starts), self._lengths)
        hash_terms = _POSITION_MULTIPLIERS.take(
            positions, mode="clip"
        ) * lower_table.take(code_points[is_alnum])
        self._words = np.add.reduceat(
            hash_terms, lengths_to_offsets(self._lengths)[:-1]
        )

        candidate_flags = (
            kind_masks[::2] & (CAPITAL | DIGIT | AT) | np.roll(self._gaps, 1) & ASSIGN
        )
        self._candidates = np.flatnonzero(
            candidate_flags * (code_points[starts] != ord(_TEXT_SEPARATOR[1]))
        )
        self._starts, self._ends = starts[self._candidates], ends[self._candidates]
        self._texts = np.searchsorted(self._origins, self._starts, "right") - 1
        self._is_number = (kind_masks[::2][self._candidates] & (LETTER | CAPITAL)) == 0
        self._is_next = np.diff(self._candidates) == 1
        is_joinable_gap = (self._gaps[self._candidates[:-1]] | SPACE | BRACKET) == (
            SPACE | BRACKET
        )
        self._is_joined = self._is_next & is_joinable_gap

    def labels(
        self, spans: Sequence[Sequence[Span]], label_ids: Mapping[str, int]
    ) -> np.ndarray:
        """Return the label id of the span overlapping each candidate, or 0 if there is none."""
        labels = np.zeros(len(self._candidates), np.int64)
        for offset, text_spans in zip(self._origins, spans):
            for kind, start, end in text_spans:
                first = np.searchsorted(self._ends, offset + start, "right")
                labels[first : np.searchsorted(self._starts, offset + end)] = label_ids[
                    kind
                ]
        return labels

    def spans(self, labels: np.ndarray, kinds: Sequence[str]) -> list[list[Span]]:
        """Return each text's spans: runs of a nonzero label separated only by spaces or brackets."""
        continues_span = self._is_joined & (labels[1:] == labels[:-1])
        first_tokens = np.flatnonzero((labels > 0) & np.append(True, ~continues_span))
        last_tokens = np.flatnonzero((labels > 0) & np.append(~continues_span, True))
        spans_by_text = [[] for _ in self._origins[:-1]]
        for first, last, text_idx in zip(
            first_tokens, last_tokens, self._texts[first_tokens]
        ):
            bounds = (
                np.array([self._starts[first], self._ends[last]])
                - self._origins[text_idx]
            )
            spans_by_text[text_idx].append(Span(kinds[labels[first]], *bounds.tolist()))
        return spans_by_text

    def graph(self, pattern_labels: np.ndarray) -> Graph:
        """Build the candidate graph; ``pattern_labels`` gives the pattern matching each, if any.

        Tokens within a text are grouped if they differ only in case and internal punctuation. A
        skip edge links each token to the next in its group, so these edges never outnumber tokens.
        """
        min_lengths = np.where(self._is_number, MIN_LINKED_DIGITS, MIN_LINKED_LETTERS)
        singleton_keys = (
            self._lengths[self._candidates] < min_lengths
        ) * self._candidates
        groups = factorize(
            _combine_hashes(
                0, self._words[self._candidates], self._texts, singleton_keys
            )
        )
        order = np.argsort(groups, kind="stable")
        is_same_group = groups[order[1:]] == groups[order[:-1]]
        chain_sources = map(
            np.flatnonzero, (self._is_joined, self._is_next > self._is_joined)
        )
        edges = [(sources, sources + 1) for sources in chain_sources]
        edges.append((order[:-1][is_same_group], order[1:][is_same_group]))
        return Graph(self._features(pattern_labels), groups, edges)

    def _features(self, pattern_labels: np.ndarray) -> np.ndarray:
        """Build hashed features. ``word[-1]`` is the previous word, ``gap[-1]`` the gap after it."""
        word, shape, gap, length = (
            {offset: values[self._candidates + offset] for offset in range(-3, 3)}
            for values in (
                self._words,
                self._shapes,
                self._gaps | SPACE | OTHER,
                np.minimum(self._lengths, LONG_TOKEN_LENGTH),
            )
        )
        templates = [
            (pattern_labels,),
            (shape[0],),
            (shape[0], length[0], self._joints[self._candidates]),
            (word[0],),
            (gap[-1], shape[0], gap[0]),
            (word[-1], gap[-1]),
            (word[-1], gap[-1], shape[0]),
            (word[-2], word[-1], gap[-1]),
            (word[-2], gap[-2], shape[-1], gap[-1]),
            (word[-2], gap[-2], shape[-1], gap[-1], shape[0]),
            (word[-3], word[-2], shape[-1], gap[-1]),
            (word[-3], gap[-3], shape[-2], gap[-2], shape[-1], gap[-1]),
            (gap[0], word[1]),
            (shape[-2], gap[-2], shape[-1], gap[-1], word[0]),
            (shape[-1], gap[-1], shape[0], gap[0], word[1]),
            (shape[0], gap[0], shape[1], gap[1], word[2]),
            (shape[-1], length[-1], gap[-1], shape[0], length[0]),
            (shape[0], length[0], gap[0], shape[1], length[1]),
        ]
        return np.column_stack(
            [_combine_hashes(seed, *parts) for seed, parts in enumerate(templates)]
        )


def _combine_hashes(seed: int, *parts: np.ndarray) -> np.ndarray:
    initial = _POSITION_MULTIPLIERS[seed]
    return reduce(lambda acc, part: mix64(acc + part.astype(np.uint64)), parts, initial)
