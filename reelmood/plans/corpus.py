"""Corpus-wide statistics: sizes, words, n-grams and sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions import text as T
from reelmood.functions.accents import fold_compatible
from reelmood.functions.arrays import explode_rows
from reelmood.operators import sentences as S
from reelmood.operators.abbreviations import cut_sentences, learn_abbreviations
from reelmood.operators.cleaning import LETTERS, PHRASE, PROFILES, RAW, Cleaner
from reelmood.operators.coverage import word_coverage
from reelmood.operators.terms import (
    count_occurrences,
    count_ngrams,
    count_terms,
    estimate_frequent_terms,
)
from reelmood.operators.versions import number_duplicates
from reelmood.operators.word_forms import induce_lexicon, stem_tokens, with_lemmas
from reelmood.operators.word_ids import encode_words, number_words
from reelmood.plans.run import Run
from reelmood.runtime import stage
from reelmood.sources.tables import SPLITS, Data, Tables

PHRASE_LENGTHS = (1, 2, 3)
PHRASE_MIN_DF = 3
TOP_PHRASES = 30_000
PHRASE_COUNTERS = 1_000_000

MIN_WORD_COUNT = 40
SUBSAMPLING_THRESHOLD = 0.001
CONTEXT_WINDOW = 10

LEXICON_MIN_DF = 5
LEXICON_MIN_LETTERS = 3

# Cleaning profiles whose tokens are looked up in the supplied embedding.
EMBEDDED_PROFILES = ("letters", "negation", "marks", "full", "lemma")
TOP_OOV_WORDS = 20


def corpus_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Count rows, ids, labels, sentences and words per split, to validate a run's input."""
    words_per_sentence = F.transform(
        T.split_sentences(T.null_to_empty("review")),
        lambda sentence: F.size(LETTERS.split(sentence)),
    )
    reviews = (
        Tables.of(spark, data).reviews(*SPLITS).withColumn("sizes", words_per_sentence)
    )
    counts = reviews.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count_if(F.col("review").isNull()).alias("n_null_reviews"),
        F.count_if(F.col("sentiment") == 1).alias("n_positive"),
        F.count_if(F.col("sentiment") == 0).alias("n_negative"),
        F.sum(F.size("sizes")).alias("n_sentences"),
        F.sum(F.aggregate("sizes", F.lit(0), lambda acc, size: acc + size)).alias(
            "n_words"
        ),
    )
    return _values(spark, split=SPLITS).join(counts, "split", "left").fillna(0)


def lemma_map(spark: SparkSession, data: Data) -> DataFrame:
    """Return every word in the corpus with its noun lemma and occurrence count."""
    tables = Tables.of(spark, data)
    words = with_lemmas(_count_words(tables), tables.read("noun_lexicon"))
    return words.select("word", "lemma", "occurrences")


def induce_lemma_map(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Compare each word's lemma from a corpus-induced lexicon with its dictionary lemma.

    The induced lexicon is saved and can replace ``noun_lexicon``. ``agreement`` is the fraction of
    words that get the same lemma from both.
    """
    run = Run(spark, "induce_lemma_map", data, output)
    counts = stage(count_terms(_tokenise_letter_words(run.tables), F.col("tokens")))
    induced = run.store(
        "noun_lexicon", induce_lexicon(counts, LEXICON_MIN_DF, LEXICON_MIN_LETTERS)
    )
    words = with_lemmas(counts.select(F.col("term").alias("word"), "df"), induced)
    comparison = stage(
        with_lemmas(words, run.tables.read("noun_lexicon"), "dictionary_lemma")
    )
    is_match = (F.col("lemma") == F.col("dictionary_lemma")).cast("double")
    agreement = comparison.agg(F.avg(is_match)).first()[0]
    run.report(agreement=agreement)
    return comparison.withColumn("agreement", F.lit(agreement).cast("double"))


def stem_map(spark: SparkSession, data: Data) -> DataFrame:
    """Return every word in the corpus with its stem and occurrence count."""
    words = _count_words(Tables.of(spark, data)).withColumn("stem", F.array("word"))
    return stem_tokens(words, "stem").select(
        "word", F.col("stem")[0].alias("stem"), "occurrences"
    )


def fold_accents(spark: SparkSession, data: Data) -> DataFrame:
    """Count terms in the documents, merging accented and unaccented spellings."""
    terms = T.unicode_words(fold_compatible(F.lower(T.null_to_empty("text"))))
    return count_terms(Tables.of(spark, data).read_spread("documents"), terms)


def ngram_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count the unigrams, bigrams and trigrams that appear in at least three reviews."""
    counts = count_ngrams(
        _tokenise_for_phrases(spark, data), F.col("tokens"), max(PHRASE_LENGTHS)
    )
    return counts.filter(F.col("df") >= PHRASE_MIN_DF).select(
        "term", T.ngram_length(F.col("term")).alias("n"), "occurrences", "df"
    )


def approx_top_phrases(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the top 30,000 n-grams, with count error within a millionth of all occurrences."""
    ngrams = T.ngrams_up_to(F.col("tokens"), max(PHRASE_LENGTHS))
    return estimate_frequent_terms(
        _tokenise_for_phrases(spark, data), ngrams, TOP_PHRASES, PHRASE_COUNTERS
    )


def approx_vocabulary_size(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the number of distinct n-grams of each length, per split and overall.

    Only HyperLogLog sketches are shuffled; the 'all' rows are unions of the per-split sketches.
    """
    by_length = F.array(
        *(T.ngrams_of_length(F.col("tokens"), n) for n in PHRASE_LENGTHS)
    )
    ngram_lists = explode_rows(
        _tokenise_for_phrases(spark, data), by_length, "terms", "split"
    )
    terms = explode_rows(
        ngram_lists, F.col("terms"), "term", "split", (F.col("position") + 1).alias("n")
    )
    sketches = terms.groupBy("split", "n").agg(
        F.count("*").alias("occurrences"),
        F.hll_sketch_agg(F.xxhash64("term"), 16).alias("sketch"),
    )
    estimates = (
        sketches.withColumn("split", F.explode(F.array("split", F.lit("all"))))
        .groupBy("split", "n")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_terms"),
        )
    )
    report_keys = _values(spark, split=(*SPLITS, "all"), n=PHRASE_LENGTHS)
    return report_keys.join(estimates, ["split", "n"], "left").fillna(0)


def sentence_corpus(spark: SparkSession, data: Data) -> DataFrame:
    """Tokenise every sentence of the labelled and unlabelled reviews."""
    tables = Tables.of(spark, data)
    return S.sentence_words(
        read_embedding_reviews(tables), Cleaner(tables.read), LETTERS
    )


def split_sentences_learned(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Split reviews into tokenised sentences, never splitting after a learned abbreviation.

    The abbreviations are saved so that :func:`cut_sentences` can reuse them on other reviews.
    """
    run = Run(spark, "split_sentences_learned", data, output)
    reviews = read_embedding_reviews(run.tables)
    sentences = cut_sentences(
        reviews, run.store("abbreviations", learn_abbreviations(reviews))
    )
    return Cleaner(run.tables.read).clean(
        sentences, LETTERS.with_stop_words(), "sentence", "words"
    )


def encode_corpus_vocabulary(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Encode each review as 256 word ids and an attention mask, using the corpus vocabulary.

    The vocabulary contains every word in the labelled and unlabelled reviews. It is saved so that
    :func:`encode_words` can encode new reviews consistently.
    """
    run = Run(spark, "encode_corpus_vocabulary", data, output)

    def tokenise(reviews: DataFrame) -> DataFrame:
        cleaned = Cleaner(run.tables.read).clean(reviews, RAW.with_stop_words())
        return cleaned.select("split", "id", "tokens")

    vocabulary = run.store(
        "vocabulary", number_words(tokenise(read_embedding_reviews(run.tables)))
    )
    return encode_words(tokenise(run.tables.reviews("labeled", "test")), vocabulary)


def embedding_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Report out-of-vocabulary (OOV) counts and top OOV words per cleaning profile and split."""
    tables = Tables.of(spark, data)
    splits = ("labeled", "test")
    profiles = {name: PROFILES[name] for name in EMBEDDED_PROFILES}
    cleaned = Cleaner(tables.read).clean_each(tables.reviews(*splits), profiles)
    tokens = cleaned.unpivot("split", list(profiles), "profile", "tokens")
    report_keys = _values(spark, profile=EMBEDDED_PROFILES, split=splits)
    stats = word_coverage(
        tokens, tables.read("word_vectors"), report_keys.columns, TOP_OOV_WORDS
    )
    oov_cols = {
        name: F.coalesce(name, F.array()) for name in ("top_unknown", "top_counts")
    }
    return (
        report_keys.join(stats, report_keys.columns, "left")
        .fillna(0)
        .withColumns(oov_cols)
    )


def subsample_frequent_words(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Subsample frequent words, save the sentences, and return each word's retained count."""
    run = Run(spark, "subsample_frequent_words", data, output)
    reviews = number_duplicates(read_embedding_reviews(run.tables))
    sentences = stage(
        S.sentence_words(
            reviews.withColumn("source", F.xxhash64(*reviews.columns)).drop("copy"),
            Cleaner(run.tables.read),
            LETTERS,
        )
    )
    words = S.with_keep_probability(
        S.frequent_words(sentences, MIN_WORD_COUNT), SUBSAMPLING_THRESHOLD
    )
    subsampled = S.thin_sentences(sentences, words, ["source", "sentence_no"])
    stored = run.store("thinned_sentences", subsampled.drop("source"))
    retained_counts = count_occurrences(stored, F.col("words")).withColumnRenamed(
        "occurrences", "kept"
    )
    return words.join(retained_counts, "term", "left").fillna({"kept": 0})


def context_pairs(spark: SparkSession, data: Data) -> DataFrame:
    """Count co-occurrences of frequent words within ten words of each other in a sentence."""
    sentences = stage(sentence_corpus(spark, data).select("words"))
    vocabulary = S.frequent_words(sentences, MIN_WORD_COUNT)
    return S.count_context_pairs(sentences, vocabulary, CONTEXT_WINDOW)


def read_embedding_reviews(tables: Tables) -> DataFrame:
    """Return ``split, id, review`` for embedding training, excluding the test split."""
    return tables.reviews("labeled", "unlabeled").drop("sentiment")


def _tokenise_letter_words(tables: Tables) -> DataFrame:
    return Cleaner(tables.read).clean(
        tables.reviews(*SPLITS), LETTERS.with_stop_words()
    )


def _count_words(tables: Tables) -> DataFrame:
    counts = count_occurrences(_tokenise_letter_words(tables), F.col("tokens"))
    return counts.withColumnRenamed("term", "word")


def _tokenise_for_phrases(spark: SparkSession, data: Data) -> DataFrame:
    tables = Tables.of(spark, data)
    return (
        Cleaner(tables.read)
        .clean(tables.reviews(*SPLITS), PHRASE)
        .select("split", "tokens")
    )


def _values(spark: SparkSession, **columns: tuple) -> DataFrame:
    """Build the Cartesian product of the column values, so reports can include empty groups."""
    df = spark.range(1, numPartitions=1)
    for name, values in columns.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df.drop("id")
