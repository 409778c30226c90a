"""Spark SQL expressions for text cleaning and tokenization. All run in the JVM with no shuffle."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unlike \s, this also matches U+0085, U+00A0 and other non-ASCII whitespace.
WHITE_SPACE = r"\p{IsWhite_Space}"

# HTML entities to decode. The ampersand comes last to prevent double decoding.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&nbsp;": "\N{NO-BREAK SPACE}",
    "&copy;": "©",
    "&middot;": "·",
    "&eacute;": "é",
    "&#39;": "'",
    "&amp;": "&",
}

# Contractions and their expansions, applied in order.
NEGATION_SUFFIX = {"n't": " not"}
NEGATION_FORMS = {"can't": "cannot", "won't": "will not", "n't": " not"}

# Two sets of placeholder tokens for expressive punctuation.
PUNCTUATION_TOKENS = {"!": " exclamation ", "?": " question ", "...": " ellipsis "}
EMPHASIS_MARK_TOKENS = {"!": " exclamationmark ", "?": " questionmark "}


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def replace_each(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply case-sensitive literal replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def strip_html(text: Column) -> Column:
    """Remove comments, scripts, styles and tags, then decode HTML entities.

    Markup is removed without inserting a separator, and unclosed markup is preserved. The capture
    groups consume the text after an unclosed delimiter in a single match, which avoids rescanning
    it from every later opening delimiter.
    """
    text = F.regexp_replace(text, r"(?s)<!--.*?-->|(<!--.*)", "$1")
    text = _strip_scripts_and_styles(text)
    text = F.regexp_replace(text, r"<[A-Za-z/!][^>]*+>|(<[A-Za-z/!][^>]*+)", "$1")
    return replace_each(text, ENTITIES)


def _strip_scripts_and_styles(text: Column) -> Column:
    """Remove closed script and style elements.

    After an unclosed tag, no later tag of that type can be closed, so only the other is matched.
    """

    def build_pattern(tag: str) -> str:
        return rf"<{tag}\b[^>]*+>.*?</{tag}\s*>"

    head = F.regexp_replace(
        text, r"(?is)<(script|style)\b(?:[^>]*+>.*?</\1\s*>|.*)", ""
    )
    well_formed = rf"[^<]++|<(?!script\b|style\b)|{build_pattern('script')}|{build_pattern('style')}"
    tail = F.regexp_extract(text, rf"(?is)\A(?:{well_formed})*+(.*)", 1)
    has_unclosed_script = F.lower(F.substring(tail, 1, 3)) == "<sc"
    tail_pattern = F.when(
        has_unclosed_script, rf"(?is){build_pattern('style')}|(<style\b.*)"
    )
    tail_pattern = tail_pattern.otherwise(
        rf"(?is){build_pattern('script')}|(<script\b.*)"
    )
    return F.concat(head, F.regexp_replace(tail, tail_pattern, "$1"))


def remove_links(text: Column) -> Column:
    """Remove URLs, matching from ``http`` or ``www`` to the next whitespace, even mid-word."""
    return F.regexp_replace(text, f"(?:http|www)[^{WHITE_SPACE}]+", "")


def normalise_for_ngrams(text: Column, punctuation: str) -> Column:
    """Strip HTML and URLs, expand negations, then apply :func:`keep_letters_and_punctuation`."""
    text = replace_each(remove_links(strip_html(text)), NEGATION_SUFFIX)
    return keep_letters_and_punctuation(text, punctuation)


def keep_letters_and_punctuation(text: Column, punctuation: str) -> Column:
    """Replace all but ASCII letters, whitespace and ``punctuation`` with spaces, then lowercase."""
    return F.lower(
        F.regexp_replace(text, f"[^a-zA-Z{WHITE_SPACE}{re.escape(punctuation)}]", " ")
    )


def ascii_words(text: Column, digits: bool = False, min_length: int = 1) -> Column:
    """Extract lowercase tokens of ASCII letters and, optionally, digits."""
    # Replace non-ASCII characters first, because a few of them lowercase to ASCII letters.
    lowercased = F.lower(F.regexp_replace(text, r"\P{ASCII}", " "))
    pattern = f"[a-z{'0-9' if digits else ''}]{{{min_length},}}"
    return F.regexp_extract_all(lowercased, F.lit(pattern), 0)


def unicode_words(text: Column) -> Column:
    """Extract tokens of two or more Unicode letters, numbers or underscores."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}_]{2,}+"), 0)


def tokenize_words_and_symbols(text: Column) -> Column:
    """Extract Unicode alphanumeric tokens, plus a token for each other non-whitespace code point."""
    return F.regexp_extract_all(text, F.lit(rf"[\p{{L}}\p{{N}}]+|[^{WHITE_SPACE}]"), 0)


def split_on_whitespace(text: Column) -> Column:
    """Split on whitespace into non-empty tokens, leaving punctuation attached."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITE_SPACE}]+"), 0)


def split_sentences(text: Column) -> Column:
    """Split on whitespace after ``.``, ``!`` or ``?``, dropping blank sentences."""
    sentences = F.split(text, f"(?<=[.!?])[{WHITE_SPACE}]+")
    return F.filter(sentences, lambda sentence: sentence.rlike(f"[^{WHITE_SPACE}]"))


def squash_repeats(word: Column) -> Column:
    """Collapse each run of three or more identical characters to two."""
    return F.regexp_replace(word, r"(.)\1{2,}+", "$1$1")


def ngrams_of_length(words: Column, length: int) -> Column:
    """Return space-joined n-grams of ``length`` words. Words must not contain spaces."""
    if length == 1:
        return words
    # A regex lookahead from each word supports codegen, unlike a lambda over positions.
    lookahead = " ".join(["[^ ]+"] * length)
    return F.regexp_extract_all(
        F.array_join(words, " "), F.lit(f"(?<![^ ])(?=({lookahead}))[^ ]+ "), 1
    )


def ngrams_up_to(words: Column, max_length: int) -> Column:
    """Return all space-joined n-grams of one to ``max_length`` words."""
    return F.concat(*(ngrams_of_length(words, n) for n in range(1, max_length + 1)))


def ngram_length(ngram: Column) -> Column:
    """Return the number of words in an n-gram."""
    return F.length(ngram) - F.length(F.replace(ngram, F.lit(" "), F.lit(""))) + 1
