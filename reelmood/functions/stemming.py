"""Porter stemmer for English (M. F. Porter, "An algorithm for suffix stripping", 1980)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import lru_cache

# The paper's suffix tables for steps 1a, 2, 3 and 4.
PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()


@lru_cache(maxsize=200_000)
def stem(word: str) -> str:
    """Return the stem of a lowercase word. Words of one or two characters are unchanged."""
    if len(word) <= 2:
        return word
    word = _strip_verb_ending(_replace_suffix(word, PLURALS, min_measure=0))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, DOUBLE_SUFFIXES, min_measure=1)
    word = _replace_suffix(word, DERIVED_SUFFIXES, min_measure=1)
    return _normalise_ending(_strip_final_suffix(word))


def _cv_pattern(word: str) -> str:
    """Map vowels to ``v`` and other characters to ``c``; ``y`` is a vowel after a consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _ends_in_short_syllable(word: str) -> bool:
    return _cv_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _split_longest_suffix(word: str, suffixes: Iterable[str]) -> tuple[str, str]:
    suffix = max(filter(word.endswith, suffixes), key=len, default="")
    return word.removesuffix(suffix), suffix


def _replace_suffix(
    word: str, replacements: Mapping[str, str], min_measure: int
) -> str:
    base, suffix = _split_longest_suffix(word, replacements)
    return (
        base + replacements[suffix]
        if suffix and _measure(base) >= min_measure
        else word
    )


def _strip_verb_ending(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, min_measure=1)
    base, suffix = _split_longest_suffix(word, ("ed", "ing"))
    pattern = _cv_pattern(base)
    if not suffix or "v" not in pattern:
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base.endswith(base[-1] * 2) and pattern.endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _measure(base) == 1 and _ends_in_short_syllable(base) else base


def _strip_final_suffix(word: str) -> str:
    base, suffix = _split_longest_suffix(word, FINAL_SUFFIXES)
    if suffix == "ion" and not base.endswith(("s", "t")):
        return word
    return base if _measure(base) > 1 else word


def _normalise_ending(word: str) -> str:
    if word.endswith("e"):
        base = word[:-1]
        if _measure(base) > (1 if _ends_in_short_syllable(base) else 0):
            word = base
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
