"""Feature sets shared across jobs: text cleaning and vectorisation of reviews."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.vectors import as_vector, assemble_features
from reelmood.operators import cleaning as profiles
from reelmood.operators.cleaning import Cleaner, CleaningProfile
from reelmood.operators.lookup import fits_broadcast, join_by_row_position
from reelmood.operators.review_vectors import (
    Standardiser,
    compute_mean_vectors,
    vector_length,
    apply_embedding_weights,
)
from reelmood.operators.splits import with_folds
from reelmood.operators.tfidf import TermSettings, Vocabulary
from reelmood.plans.run import Run
from reelmood.runtime import stage
from reelmood.sources.tables import Tables, is_training_row


@dataclass(frozen=True)
class TermFeatureConfig:
    """Configuration for sparse features: a cleaning profile and vocabulary settings."""

    profile: CleaningProfile
    terms: TermSettings
    raw_counts: bool = False

    def but(self, **term_settings: float) -> TermFeatureConfig:
        return replace(self, terms=replace(self.terms, **term_settings))


@dataclass(frozen=True)
class VectorFeatureConfig:
    """Configuration for dense features: the mean token embedding, optionally weighted."""

    profile: CleaningProfile
    idf: TermFeatureConfig | None = None
    factors: Mapping[str, float] | None = None


WORD_COUNTS = TermFeatureConfig(
    replace(profiles.BOW, min_length=2), TermSettings(5_000), raw_counts=True
)
RAW_TFIDF = TermFeatureConfig(profiles.RAW, TermSettings(10_000, max_ngram=2, min_df=5))
WIDE_RAW_TFIDF = RAW_TFIDF.but(max_terms=15_000, min_df=3, max_df_share=0.8)
PHRASE_TFIDF = TermFeatureConfig(
    profiles.PHRASE, TermSettings(20_000, max_ngram=3, min_df=3, max_df_share=0.7)
)
SUBLINEAR_TFIDF = TermFeatureConfig(
    replace(profiles.FULL, final_stop_list="broad"),
    TermSettings(25_000, max_ngram=3, min_df=2, max_df_share=0.7, sublinear=True),
)
FOLDED_TFIDF = TermFeatureConfig(
    profiles.FOLDED, TermSettings(25_000, max_ngram=3, min_df=2, max_df_share=0.6)
)
WIDE_SUBLINEAR_TFIDF = SUBLINEAR_TFIDF.but(max_terms=30_000, min_df=1, max_df_share=0.8)

# Weight multipliers for sentiment and negation words, relative to other words.
STRONG_WORDS = (
    "excellent amazing fantastic wonderful terrible awful horrible disgusting".split()
)
MILD_WORDS = "good great bad poor".split()
SENTIMENT_FACTORS = dict.fromkeys(STRONG_WORDS, 2.0) | dict.fromkeys(MILD_WORDS, 1.5)
MILD_NEGATION_FACTORS = dict.fromkeys(["not", "no", "never"], 1.5)
STRONG_NEGATION_FACTORS = dict.fromkeys(["not", "no", "never", "nor"], 1.8)

MEAN_VECTORS = VectorFeatureConfig(profiles.LETTERS)
NEGATION_VECTORS = VectorFeatureConfig(profiles.NEGATION)
LEMMA_VECTORS = VectorFeatureConfig(profiles.LEMMA)
IDF_VECTORS = VectorFeatureConfig(profiles.MARKS, RAW_TFIDF.but(max_ngram=1, min_df=1))
LEXICON_IDF = RAW_TFIDF.but(max_terms=15_000, min_df=1)
LEXICON_VECTORS = VectorFeatureConfig(
    profiles.FULL_WITH_LINKS, LEXICON_IDF, SENTIMENT_FACTORS | MILD_NEGATION_FACTORS
)
STRONG_NEGATION_VECTORS = VectorFeatureConfig(
    profiles.FULL, LEXICON_IDF, SENTIMENT_FACTORS | STRONG_NEGATION_FACTORS
)


def select_training_rows(df: DataFrame) -> DataFrame:
    return df.filter((F.col("split") == "labeled") & is_training_row())


def select_test_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "test").drop("split", "sentiment")


def stage_labeled(df: DataFrame) -> DataFrame:
    """Checkpoint only the labelled rows: fitting rereads them, while test rows are read once."""
    is_labeled = F.col("split") == "labeled"
    # Restore ``split`` as a literal so that later filters on it can prune a branch of the union.
    labeled_df = stage(df.filter(is_labeled)).withColumn("split", F.lit("labeled"))
    return labeled_df.unionByName(df.filter(~is_labeled))


class FeatureBuilder:
    """Builds features for the labelled and test reviews, fitting on training rows only.

    Results contain ``split, id, sentiment`` and the feature columns.
    """

    def __init__(self, tables: Tables) -> None:
        self.tables = tables
        self.cleaner = Cleaner(tables.read)
        self._idf_maps: dict[TermFeatureConfig, Vocabulary] = {}

    def reviews(self) -> DataFrame:
        return self.tables.reviews("labeled", "test")

    def training_terms(self, config: TermFeatureConfig) -> tuple[DataFrame, Vocabulary]:
        """Return sparse ``features`` for the training rows only, and the fitted vocabulary."""
        return self.terms(config, self.tables.training_reviews())

    def terms(
        self,
        config: TermFeatureConfig,
        reviews: DataFrame | None = None,
        output_col: str = "features",
    ) -> tuple[DataFrame, Vocabulary]:
        """Replace ``review`` with sparse features and return them with the fitted vocabulary."""
        reviews = self.reviews() if reviews is None else reviews
        tokens = stage_labeled(
            self.cleaner.clean(reviews, config.profile).drop("review")
        )
        return _add_term_features(tokens, config, output_col)

    def add_vectors(
        self,
        reviews: DataFrame,
        config: VectorFeatureConfig,
        output_col: str,
        dimensions: int | None = None,
    ) -> DataFrame:
        """Add ``n_known`` and the review vector."""
        embedding = self.tables.read("word_vectors")
        if config.idf:
            embedding = apply_embedding_weights(
                embedding, self._idf_map(config.idf), config.factors
            )
        tokens = self.cleaner.clean(reviews, config.profile)
        return compute_mean_vectors(tokens, embedding, output_col, dimensions)

    def vectors(
        self, config: VectorFeatureConfig, dimensions: int | None = None
    ) -> DataFrame:
        """Return ``n_known`` and dense ``features`` for each review."""
        return self.add_vectors(self.reviews(), config, "features", dimensions).drop(
            "review"
        )

    def fused(
        self, term_config: TermFeatureConfig, vector_config: VectorFeatureConfig
    ) -> tuple[DataFrame, Vocabulary]:
        """Build sparse ``tfidf``, a standardised ``vector`` and their concatenation, ``fused``.

        Both feature blocks are computed on the same row, which avoids a join, and both are fitted
        from a single checkpoint.
        """
        vectors = self.add_vectors(self.reviews(), vector_config, "vector")
        scaled_df = standardise(
            self.cleaner.clean(vectors, term_config.profile).drop("review"), "vector"
        )
        features, vocabulary = _add_term_features(scaled_df, term_config, "tfidf")
        dimensions = vector_length(self.tables.read("word_vectors"))
        blocks = (F.col("tfidf"), len(vocabulary)), (
            as_vector(features, "vector"),
            dimensions,
        )
        return assemble_features(features, "fused", *blocks), vocabulary

    def _idf_map(self, config: TermFeatureConfig) -> Vocabulary:
        if config not in self._idf_maps:
            tokens = self.cleaner.clean(self.tables.training_reviews(), config.profile)
            self._idf_maps[config] = Vocabulary.fit(tokens, config.terms)
        return self._idf_maps[config]


def _add_term_features(
    tokens: DataFrame, config: TermFeatureConfig, output_col: str
) -> tuple[DataFrame, Vocabulary]:
    vocabulary = Vocabulary.fit(select_training_rows(tokens), config.terms)
    encode = vocabulary.counts if config.raw_counts else vocabulary.weights
    return encode(tokens, output_col), vocabulary


def standardise(
    df: DataFrame, column: str = "features", staged: bool = True
) -> DataFrame:
    """Centre and scale a dense column using statistics from the training rows."""
    df = stage_labeled(df) if staged else df
    scaler = Standardiser.fit(select_training_rows(df), column)
    return df.withColumn(column, scaler.scale(F.col(column)))


def load_cached_vectors(run: Run, config: VectorFeatureConfig) -> DataFrame:
    """Load ``split, id, n_known, features`` from the cache, computing them on a miss.

    A cache hit reads neither the review text nor the embeddings.
    """
    input_tables = ["labeled_reviews", "test_reviews", "word_vectors"]
    input_tables += Cleaner.tables_for(config.profile)

    def compute() -> DataFrame:
        return FeatureBuilder(run.tables).vectors(config).drop("sentiment")

    return run.cached(config, input_tables, compute).read_table()


def join_labels(vectors: DataFrame, tables: Tables, folds: int = 0) -> DataFrame:
    """Return the cached training and test vectors, with training ``sentiment`` joined on ``id``.

    If ``folds`` is set and the ids are unique, ``fold`` is assigned to the labels first to avoid
    a second join on the vectors.
    """
    is_labeled = F.col("split") == "labeled"
    labels = tables.training_labels()
    # The vectors are 50x larger than the labels: avoid shuffling them if possible, and never sort.
    join_strategy = "broadcast" if fits_broadcast(labels) else "shuffle_hash"
    if folds and _has_unique_ids(tables):
        labels = stage(with_folds(labels.dropna(subset="id"), fold=folds))
    training_df = vectors.filter(is_labeled).join(labels.hint(join_strategy), "id")
    return training_df.unionByName(
        vectors.filter(~is_labeled), allowMissingColumns=True
    )


def standardise_with_labels(
    vectors: DataFrame, tables: Tables, folds: int = 0
) -> DataFrame:
    """Join labels to cached vectors and standardise them. Checkpoint only if the join shuffles."""
    exceeds_broadcast_limit = not fits_broadcast(tables.training_labels())
    if (
        exceeds_broadcast_limit
        and (joined_df := _join_labels_by_row_position(vectors, tables, folds))
        is not None
    ):
        return standardise(joined_df, staged=False)
    return standardise(
        join_labels(vectors, tables, folds), staged=exceeds_broadcast_limit
    )


def _join_labels_by_row_position(
    vectors: DataFrame, tables: Tables, folds: int
) -> DataFrame | None:
    """Like :func:`join_labels`, but broadcast only one or two bytes per label.

    Return ``None`` if the ids do not allow a positional join.
    """
    if not _has_unique_ids(tables):
        return None
    labels = tables.training_labels().dropna(subset="id")
    labels = stage(with_folds(labels, fold=folds)) if folds else labels
    training_df = join_by_row_position(
        vectors, labels.withColumn("split", F.lit("labeled")), ["split", "id"]
    )
    if training_df is None:
        return None
    is_labeled = F.col("split") == "labeled"
    test_df = vectors.filter(~is_labeled)
    return training_df.filter(is_labeled).unionByName(test_df, allowMissingColumns=True)


def _has_unique_ids(tables: Tables) -> bool:
    return (
        tables.read("labeled_reviews")
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
