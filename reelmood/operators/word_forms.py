"""Stemming and noun lemmatisation."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.batches import unflatten_like
from reelmood.functions.stemming import stem
from reelmood.operators.lookup import lookup_tokens
from reelmood.runtime import ship_library

# Maps each regular English plural suffix to its singular suffix.
PLURAL_ENDINGS = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}


def stem_tokens(df: DataFrame, tokens_col: str) -> DataFrame:
    """Replace every token with its stem. Each distinct word is stemmed once per Arrow batch."""
    ship_library(df.sparkSession)

    @F.arrow_udf("array<string>")
    def stem_udf(token_lists: pa.Array) -> pa.Array:
        words = token_lists.flatten().dictionary_encode()
        stemmed = pa.array(
            map(stem, words.dictionary.to_pylist()), words.dictionary.type
        )
        return unflatten_like(stemmed.take(words.indices), token_lists)

    return df.withColumn(tokens_col, stem_udf(tokens_col))


def build_lemma_table(noun_lexicon: DataFrame) -> DataFrame:
    """Return ``word, lemma`` for every word that differs from its noun lemma.

    A word maps to the shortest noun that it equals or is a plural of, with ties broken by code
    point. An irregular plural is never treated as a regular one. Inflecting the lexicon, rather
    than analysing the corpus, keeps this table's size independent of the corpus size.
    """
    noun = F.col("noun")
    forms = F.concat(F.array(noun, "irregular_plural"), _regular_plurals(noun))
    candidates = noun_lexicon.select(
        noun, F.posexplode(forms).alias("form", "word")
    ).dropna()
    is_irregular = F.col("form") == 1
    is_regular = F.col("form") > 1

    def shortest(condition: Column) -> Column:
        return F.min(F.when(condition, F.struct(F.length(noun), noun)))["noun"]

    lemma = F.when(F.bool_or(is_irregular), shortest(~is_regular)).otherwise(
        shortest(F.lit(True))
    )
    lemmas = candidates.groupBy("word").agg(lemma.alias("lemma"))
    return lemmas.filter(F.col("word") != F.col("lemma"))


def induce_lexicon(term_counts: DataFrame, min_df: int, min_letters: int) -> DataFrame:
    """Build a noun lexicon from the terms with a document frequency of at least ``min_df``.

    A frequent term is assumed to be a valid word, and therefore the lemma of its plurals. Short
    terms are excluded to avoid mapping 'is' to 'i'. ``irregular_plural`` is always null.
    """
    is_eligible = (F.col("df") >= min_df) & (F.length("term") >= min_letters)
    return term_counts.filter(is_eligible).select(
        F.col("term").alias("noun"),
        F.lit(None).cast("string").alias("irregular_plural"),
    )


def with_lemmas(
    words: DataFrame, noun_lexicon: DataFrame, output_col: str = "lemma"
) -> DataFrame:
    """Add the lemma of each distinct ``word``, falling back to the word itself."""
    joined = words.join(
        build_lemma_table(noun_lexicon).toDF("word", output_col), "word", "left"
    )
    return joined.withColumn(output_col, F.coalesce(output_col, "word"))


def lemmatise_tokens(df: DataFrame, tokens_col: str, lemmas: DataFrame) -> DataFrame:
    """Lemmatise tokens using a :func:`build_lemma_table` result, keeping unmatched tokens."""
    return lookup_tokens(df, tokens_col, lemmas, tokens_col, keep_unlisted=True)


def _regular_plurals(noun: Column) -> Column:
    forms = [
        F.when(
            noun.endswith(singular),
            F.concat(F.left(noun, F.length(noun) - len(singular)), F.lit(plural)),
        )
        for plural, singular in PLURAL_ENDINGS.items()
    ]
    return F.array_compact(F.array(*forms))
