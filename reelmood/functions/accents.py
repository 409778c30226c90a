"""Unicode decomposition, which Spark SQL lacks, using lookup tables applied in the JVM.

The tables are built once from Python's Unicode database. Characters are decomposed individually, so
retained combining marks are not canonically reordered. ASCII text passes through unchanged.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterable, Mapping
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmood.functions.arrays import bind

# A Hangul syllable combines a leading consonant, a vowel and an optional trailing consonant
# (Unicode Standard, 3.12).
HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
LEADS = range(0x1100, 0x1113)
VOWELS = range(0x1161, 0x1176)
TAILS = range(0x11A8, 0x11C3)


def fold_compatible(text: Column) -> Column:
    """Apply compatibility decomposition (NFKD) and drop characters with a combining class."""
    return _decompose(text, _build_replacements("NFKD", unicodedata.combining))


def drop_nonspacing_marks(text: Column) -> Column:
    """Apply canonical decomposition (NFD) and drop nonspacing marks."""
    return _decompose(text, _build_replacements("NFD", _is_nonspacing))


def _is_nonspacing(character: str) -> bool:
    return unicodedata.category(character) == "Mn"


@cache
def _build_replacements(form: str, is_accent: Callable[[str], int]) -> dict[str, str]:
    """Map each character that changes to its accent-free form, excluding Hangul syllables."""
    stripped = {
        old: "".join(
            char for char in unicodedata.normalize(form, old) if not is_accent(char)
        )
        for old in map(chr, range(sys.maxunicode + 1))
        if unicodedata.decomposition(old) or is_accent(old)
    }
    return {old: new for old, new in stripped.items() if new != old}


def _decompose(text: Column, replacements: Mapping[str, str]) -> Column:
    one_to_one = {old: new for old, new in replacements.items() if len(new) == 1}
    one_to_many = {old: new for old, new in replacements.items() if len(new) > 1}
    deletions = [old for old, new in replacements.items() if not new]

    def apply_replacements(col: Column) -> Column:
        # translate deletes characters that have no counterpart in the replacement string.
        table = "".join([*one_to_one, *deletions]), "".join(one_to_one.values())
        is_ascii = F.octet_length(col) == F.length(col)
        return F.when(is_ascii, col).otherwise(
            F.translate(_expand_characters(col, one_to_many), *table)
        )

    return bind(text, apply_replacements)


def _expand_characters(text: Column, expansions: Mapping[str, str]) -> Column:
    """Apply one-to-many character replacements, which ``translate`` does not support."""
    serialized = F.lit("\n".join(f"{old}\t{new}" for old, new in expansions.items()))
    lookup = F.str_to_map(serialized, F.lit("\n"), F.lit("\t"))
    expandable_pattern = _character_class([*map(ord, expansions), *HANGUL_SYLLABLES])

    def expand_first_char(segment: Column) -> Column:
        first = F.substring(segment, 1, 1)
        expanded = F.coalesce(
            _decompose_hangul_syllable(first), F.try_element_at(lookup, first), first
        )
        return F.concat(expanded, F.substr(segment, F.lit(2)))

    # The first lookahead lets ASCII characters skip the expensive second one.
    segments = F.split(text, rf"(?=[^\x00-\x7f])(?={expandable_pattern})")
    return F.array_join(F.transform(segments, expand_first_char), "")


def _decompose_hangul_syllable(character: Column) -> Column:
    """Return the two or three jamo of a Hangul syllable, or null for any other character."""

    def get_jamo(code_points: range, index: Column) -> Column:
        return F.substr(
            F.lit("".join(map(chr, code_points))), index.cast("int") + 1, F.lit(1)
        )

    offset = F.ascii(character) - HANGUL_SYLLABLES.start
    tail_count = len(TAILS) + 1
    lead = get_jamo(LEADS, offset / (tail_count * len(VOWELS)))
    vowel = get_jamo(VOWELS, offset % (tail_count * len(VOWELS)) / tail_count)
    tail = F.when(offset % tail_count > 0, get_jamo(TAILS, offset % tail_count - 1))
    return F.when(
        offset.between(0, len(HANGUL_SYLLABLES) - 1), F.concat_ws("", lead, vowel, tail)
    )


def _character_class(code_points: Iterable[int]) -> str:
    """Build a regex character class, collapsing consecutive code points into ranges."""
    grouped = groupby(enumerate(sorted(code_points)), lambda pair: pair[1] - pair[0])
    runs = ([code for _, code in run] for _, run in grouped)
    return "[" + "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs) + "]"
