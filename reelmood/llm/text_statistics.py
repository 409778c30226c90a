"""Spark column expressions for the text statistics used by quality rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmood.functions.arrays import bind, total

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


def text_counts(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are split on ASCII whitespace.

    * ``n_words`` and ``word_chars``: words and the characters in them,
    * ``n_symbols``: characters that appear in ``SYMBOLS``,
    * ``n_lines``: non-blank lines, and ``n_dup_lines``: those that duplicate an earlier line,
    * ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text,
    * ``n_distinct_words``, ``n_letters``, ``n_capitals`` and ``n_digits``.
    """

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        word_chars = F.length(F.concat_ws("", words))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars(SYMBOLS),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_letters": word_chars
            - F.length(F.regexp_replace(text, r"[\s\p{L}\p{M}]+", "")),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("0-9"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(F.struct(words.alias("words"), lines.alias("lines")), build_counts)


def quality_metrics() -> dict[str, Column]:
    """Return the metrics available to quality rules. Expects :func:`text_counts` fields as columns."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))

    return {
        "words": F.col("n_words").cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "letter_share": ratio("n_letters", "word_chars"),
        "capital_share": ratio("n_capitals", "n_letters"),
        "digit_share": ratio("n_digits", "word_chars"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams: prefilter by hash, then sort and compare candidates as text."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, index + step)["key"] for step in (-1, 1)
            )
            return entry["key"].eqNullSafe(before) | entry["key"].eqNullSafe(after)

        return F.filter(sorted_ngrams, has_duplicate)["start"]

    def find_candidate_starts(sorted_hashes: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            before, after = (
                F.shiftright(F.get(sorted_hashes, index + step), 32) for step in (-1, 1)
            )
            return F.shiftright(entry, 32).isin(before, after)

        return F.transform(
            F.filter(sorted_hashes, has_duplicate),
            lambda entry: entry.bitwiseAND(0xFFFFFFFF),
        )

    def to_hash_entry(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def to_text_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("key"), start.alias("start")
        )

    def count_covered(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, count_newly_covered))

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    candidates = bind(
        F.sort_array(F.transform(starts, to_hash_entry)), find_candidate_starts
    )
    repeats = bind(
        F.sort_array(F.transform(candidates, to_text_entry)), find_repeat_starts
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, bind(F.sort_array(repeats), count_covered)
    ).otherwise(0)
