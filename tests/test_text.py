"""Test text processing rules, and compare jobs that have no SQL equivalent with plain Python."""

from __future__ import annotations

import html
import random
import re
import time
import unicodedata
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmood.functions import text
from reelmood.functions.arrays import count_values, remove_words
from reelmood.functions.stemming import stem
from reelmood.operators import cleaning as profiles
from reelmood.operators.cleaning import Cleaner
from reelmood.plans import corpus
from reelmood.sources.tables import Tables
from tests.made_up_tables import generate_table_rows

PUBLISHED_STEMS = """
caresses:caress ponies:poni caress:caress cats:cat feed:feed agreed:agre plastered:plaster
bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop
tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky
relational:relat conditional:condit rational:ration digitizer:digit conformabli:conform
vietnamization:vietnam decisiveness:decis sensibiliti:sensibl triplicate:triplic formative:form
hopeful:hope goodness:good revival:reviv allowance:allow replacement:replac adoption:adopt
homologous:homolog bowdlerize:bowdler probate:probat rate:rate cease:ceas controll:control
roll:roll generalizations:gener oscillators:oscil
""".split()

CLEANING_CASES = [
    (profiles.BOW, "good<br />bad<hr>", "good bad hr"),
    (profiles.LETTERS, "good<br />bad Don't", "goodbad"),
    (profiles.NEGATION, "I can't, DON'T see awwwful", "ca not see"),
    (profiles.MARKS, "sooooo 1000!?", "soo 100 exclamationmark questionmark"),
    (
        profiles.FULL,
        "No, won't... http://a.example?films",
        "will not ellipsis question film",
    ),
    (profiles.LEMMA, "great! - so heroes has men", "great! - so hero ha man"),
    (profiles.STEM, "This acting movies. children's", "thi act movies. children'"),
    (profiles.RAW, "a Café<br />x_1", "café br x_1"),
]


@pytest.mark.parametrize("pair", PUBLISHED_STEMS)
def test_stemmer_matches_published_examples(pair):
    word, expected = pair.split(":")
    assert stem(word) == expected


def test_stemmer_omits_later_porter_revisions():
    assert [stem(word) for word in ("as", "possibly", "analogy")] == [
        "as",
        "possibli",
        "analogi",
    ]


@given(st.text("abeilsyng.'", max_size=12))
def test_stem_is_never_longer_than_input(word):
    assert len(stem(word)) <= len(word)


@pytest.mark.parametrize(("profile", "review", "expected"), CLEANING_CASES)
def test_cleaning_profiles_produce_expected_tokens(
    spark, made_up, profile, review, expected
):
    df = spark.range(1).select(F.lit(review).alias("review"))
    cleaned_df = Cleaner(Tables(spark, made_up).read).clean(df, profile)
    assert cleaned_df.first().tokens == expected.split()


def test_stop_word_removal_handles_special_characters(spark):
    stop_words = ["it's", "a\\", "${env:HOME}", "😍", "é"]
    df = spark.range(1).select(F.lit([*stop_words, "kept", "kept"]).alias("tokens"))
    assert df.select(remove_words("tokens", stop_words)).first()[0] == ["kept", "kept"]
    assert len(df.select(remove_words("tokens", [])).first()[0]) == 7


def test_strip_html_matches_reference_regexes_on_random_markup(spark):
    fragments = [
        "<",
        ">",
        "<!--",
        "-->",
        "<b",
        "</",
        "<script>",
        "</SCRIPT>",
        "<style>",
        "</style>",
    ]
    fragments += ["&", "amp;", "lt;", "a", " ", "\n"]
    rng = random.Random(0)
    rows = [("".join(rng.choices(fragments, k=14)),) for _ in range(3_000)]
    df = spark.createDataFrame(rows, "review string")
    for review, stripped in df.select(
        "review", text.strip_html(F.col("review"))
    ).collect():
        for pattern in (
            "<!--.*?-->",
            r"<(script|style)\b[^>]*>.*?</\1>",
            "<[a-z/!][^>]*>",
        ):
            review = re.sub(pattern, "", review, flags=re.DOTALL | re.IGNORECASE)
        assert stripped == re.sub(
            "&amp;|&lt;", lambda match: html.unescape(match[0]), review
        )


@pytest.mark.parametrize(
    ("piece", "left"),
    [
        ("<!--<a", "<!--<a"),
        ("<script>a <STYLE>", "a "),
        ("<script>a<style>b</style>", "a"),
        ("<style>a<script>b</script>", "a"),
        ("<script <style ", "<script <style "),
    ],
)
def test_unclosed_markup_is_stripped_in_linear_time(spark, piece, left):
    df = spark.createDataFrame([(piece * 100_000,)], "review string")
    start_time = time.monotonic()
    assert df.select(text.strip_html(F.col("review"))).first()[0] == left * 100_000
    assert time.monotonic() - start_time < 30


def test_accent_folding_works_across_profiles(spark, made_up):
    df = spark.range(1).select(
        F.lit("CAFÉ <b>caf&eacute;</b> cafe\u0301 ﬁlm").alias("review")
    )
    cleaner = Cleaner(Tables(spark, made_up).read)
    for profile in (profiles.FOLDED, replace(profiles.LEMMA, fold_accents=True)):
        assert cleaner.clean(df, profile).first().tokens == [
            "cafe",
            "cafe",
            "cafe",
            "film",
        ]


def test_count_values_returns_sorted_values_with_counts(spark):
    df = spark.createDataFrame([([3, 1, 3, 3, 0],), ([],)], "numbers array<int>")
    actual = [
        tuple(row[0]) for row in df.select(count_values(F.col("numbers"))).collect()
    ]
    assert actual == [([0, 1, 3], [1, 1, 3]), ([], [])]


def test_stem_map_covers_same_words_as_lemma_map(spark, made_up):
    counts = {
        row.word: row.occurrences for row in corpus.lemma_map(spark, made_up).collect()
    }
    stems = corpus.stem_map(spark, made_up).collect()
    assert sorted(map(tuple, stems)) == sorted(
        (w, stem(w), n) for w, n in counts.items()
    )


def test_fold_accents_counts_match_python_reference(spark, made_up):
    occurrences, doc_freq = Counter(), Counter()
    for _, document in generate_table_rows()["documents"]:
        decomposed = unicodedata.normalize("NFKD", (document or "").lower())
        terms = re.findall(
            r"\w\w+", "".join(c for c in decomposed if not unicodedata.combining(c))
        )
        occurrences.update(terms)
        doc_freq.update(set(terms))
    actual = {
        row.term: row[1:] for row in corpus.fold_accents(spark, made_up).collect()
    }
    assert actual == {
        term: (count, doc_freq[term]) for term, count in occurrences.items()
    }
    assert {"cafe", "naive", "22"} <= actual.keys()
