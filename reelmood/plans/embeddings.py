"""Jobs that train, save, query and cluster word vectors."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.arrays import norm, total, unit_length
from reelmood.operators import cleaning as profiles
from reelmood.operators import neighbours, probes
from reelmood.operators.approximate_neighbours import approximate_neighbours
from reelmood.operators.cleaning import Cleaner, CleaningProfile
from reelmood.operators.clustering import cluster_words, count_clusters
from reelmood.operators.cooccurrence import Factorisation, learn_cooccurrence_vectors
from reelmood.operators.review_vectors import vector_length
from reelmood.operators.sentences import sentence_words
from reelmood.operators.skip_gram import SkipGram, learn_word_vectors
from reelmood.plans import corpus
from reelmood.plans.run import Run
from reelmood.runtime import observe_metrics, stage
from reelmood.sources.tables import Data, Tables

NEIGHBOURS = 5
WORDS_PER_CLUSTER = 5
FIXED_CLUSTERS = 1_000
CLUSTER_RESTARTS = 10

# Queries for spot-checking an embedding. A leading minus subtracts that word's vector.
PROBES = [
    ("odd_one_out", "man woman child kitchen"),
    ("odd_one_out", "paris london berlin tokyo"),
    ("odd_one_out", "cat dog bird fish"),
    ("similar", "queen"),
    ("similar", "king"),
    ("similar", "happy"),
    ("similar", "sad"),
    ("analogy", "king woman -man"),
]


@dataclass(frozen=True)
class EmbeddingConfig:
    """Sentence cleaning and training settings for a word embedding."""

    profile: CleaningProfile
    training: SkipGram
    unit_length: bool

    @property
    def inputs(self) -> list[str]:
        lookup_tables = Cleaner.tables_for(self.profile.with_stop_words())
        return ["labeled_reviews", "unlabeled_reviews", *lookup_tables]

    def shared_by(self, workers: int | None) -> EmbeddingConfig:
        return replace(self, training=replace(self.training, workers=workers))


WORD_EMBEDDING = EmbeddingConfig(
    profiles.LETTERS,
    SkipGram(
        300, corpus.CONTEXT_WINDOW, corpus.MIN_WORD_COUNT, corpus.SUBSAMPLING_THRESHOLD
    ),
    unit_length=True,
)
STEM_EMBEDDING = EmbeddingConfig(
    profiles.STEM,
    SkipGram(
        dimensions=500, window=20, min_count=20, sample=0.0001, epochs=15, thinnings=5
    ),
    unit_length=False,
)
WORD_FACTORISATION = Factorisation(300, corpus.CONTEXT_WINDOW, corpus.MIN_WORD_COUNT)


def stage_sentences(run: Run, profile: CleaningProfile) -> DataFrame:
    """Stage the ``words`` of every sentence and report the observed review and sentence counts."""
    review_obs = Observation()
    sentence_obs = Observation()
    reviews = observe_metrics(
        corpus.read_embedding_reviews(run.tables),
        review_obs,
        F.count("*").alias("reviews"),
    )
    words = sentence_words(reviews, Cleaner(run.tables.read), profile).select("words")
    sentences = stage(words.observe(sentence_obs, F.count("*").alias("sentences")))
    run.report(**review_obs.get, **sentence_obs.get)
    return sentences


def train_embedding(run: Run, config: EmbeddingConfig) -> DataFrame:
    """Train on the labelled and unlabelled reviews and return ``term, occurrences, vector``."""
    vectors = learn_word_vectors(stage_sentences(run, config.profile), config.training)
    if config.unit_length:
        return vectors.withColumn(
            "vector", unit_length(F.col("vector")).cast("array<float>")
        )
    return vectors


def train_word_vectors(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    workers: int | None = None,
) -> DataFrame:
    """Train and save 300-dimensional unit word vectors that can replace ``word_vectors``."""
    run = Run(spark, "train_word_vectors", data, output)
    return run.store(
        "embedding", train_embedding(run, WORD_EMBEDDING.shared_by(workers))
    )


def train_word_vectors_large(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    workers: int | None = None,
) -> DataFrame:
    """Train and save a 500-dimensional embedding of stemmed tokens."""
    run = Run(spark, "train_word_vectors_large", data, output)
    return run.store(
        "embedding", train_embedding(run, STEM_EMBEDDING.shared_by(workers))
    )


def train_cooccurrence_vectors(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    workers: int | None = None,
) -> DataFrame:
    """Train and save unit word vectors by co-occurrence factorisation, on any number of workers.

    The saved table can replace ``word_vectors``. ``n_contexts`` and ``association_sum`` are the
    count and sum of a word's positive associations, the only input used to train its vector.
    """
    run = Run(spark, "train_cooccurrence_vectors", data, output)
    sentences = stage_sentences(run, profiles.LETTERS)
    config = replace(WORD_FACTORISATION, workers=workers)
    return run.store("embedding", learn_cooccurrence_vectors(sentences, config))


def store_unit_vectors(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    name: str = "unit_vectors",
) -> DataFrame:
    """Normalise the vectors to unit length, save them under ``name``, and read them back."""
    run = Run(spark, "store_unit_vectors", data, output)
    vector = F.col("vector")
    normalised = run.tables.read_spread("word_vectors").select(
        "term",
        norm(vector).alias("norm"),
        unit_length(vector).cast("array<float>").alias("vector"),
    )
    run.store(name, normalised)
    loaded = run.versions(name).latest().read_table()
    run.report(**describe_embedding(loaded))
    return loaded


def describe_embedding(embedding: DataFrame) -> dict[str, int]:
    return {
        "vocabulary_size": embedding.count(),
        "vector_length": vector_length(embedding),
    }


def nearest_words(spark: SparkSession, data: Data) -> DataFrame:
    """Return the five nearest neighbours of every word in the embedding by cosine similarity."""
    vectors = _stage_unit_vectors(spark, data)
    return _to_neighbour_pairs(
        neighbours.nearest(neighbours.words_as_queries(vectors), vectors, NEIGHBOURS)
    )


def approx_nearest_words(spark: SparkSession, data: Data) -> DataFrame:
    """Approximate :func:`nearest_words` for embeddings too large for an all-pairs comparison."""
    return _to_neighbour_pairs(
        approximate_neighbours(_stage_unit_vectors(spark, data), NEIGHBOURS)
    )


def probe_similar_words(spark: SparkSession, data: Data) -> DataFrame:
    """Run the similarity and analogy probes. Out-of-vocabulary words do not block other probes."""
    queries = Tables.of(spark, data).read("word_probes")
    return probes.similar_words(queries, _stage_unit_vectors(spark, data))


def probe_odd_one_out(spark: SparkSession, data: Data) -> DataFrame:
    """Return the word in each probe that is least similar to the others."""
    queries = Tables.of(spark, data).read("word_probes")
    return probes.odd_one_out(queries, _stage_unit_vectors(spark, data))


def explore_word_vectors(spark: SparkSession, data: Data) -> DataFrame:
    """Spot-check the embedding with odd-one-out, similarity and analogy queries."""
    rows = [(probe_id, *probe) for probe_id, probe in enumerate(PROBES)]
    raw_queries = spark.createDataFrame(
        rows, "probe_id bigint, kind string, question string"
    )
    queries = raw_queries.withColumns(
        {
            "words": F.regexp_extract_all("question", F.lit(r"(?:^| )(\w+)")),
            "minus_words": F.regexp_extract_all("question", F.lit(r"-(\w+)")),
        }
    )
    vectors = _stage_unit_vectors(spark, data)
    outliers = probes.odd_one_out(queries, vectors).withColumn(
        "rank", F.isnotnull("term").cast("int")
    )
    results = probes.similar_words(queries, vectors).unionByName(
        outliers.drop("n_known")
    )
    return raw_queries.join(results, "probe_id").drop("probe_id")


def fit_fine_clusters(embedding: DataFrame) -> tuple[DataFrame, int]:
    """Fit clusters of about five words each and return the assignments and cluster count."""
    k = embedding.count() // WORDS_PER_CLUSTER
    return cluster_words(embedding, k)[0], k


def fit_best_clusters(embedding: DataFrame) -> tuple[DataFrame, list[float]]:
    """Fit up to 1,000 clusters ten times and return the lowest-cost result and each run's cost."""
    k = min(FIXED_CLUSTERS, embedding.select("vector").distinct().count())
    return cluster_words(embedding, k, CLUSTER_RESTARTS)


def word_clusters(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Group the embedding's words into clusters of about five and save the assignments."""
    run = Run(spark, "word_clusters", data, output)
    return run.store(
        "clusters", fit_fine_clusters(run.tables.read_spread("word_vectors"))[0]
    )


def word_clusters_best_of_ten(spark: SparkSession, data: Data) -> DataFrame:
    """Fit up to 1,000 word clusters from ten initialisations and keep the lowest-cost result."""
    clusters, costs = fit_best_clusters(
        Tables.of(spark, data).read_spread("word_vectors")
    )
    return clusters.withColumn("run_costs", F.lit(costs))


def bag_of_centroids(spark: SparkSession, data: Data) -> DataFrame:
    """Represent each review by its word count per cluster."""
    tables = Tables.of(spark, data)
    tokens = Cleaner(tables.read).clean(
        tables.reviews("labeled", "test"), profiles.LETTERS
    )
    clusters, _ = fit_fine_clusters(tables.read_spread("word_vectors"))
    return count_clusters(tokens, stage(clusters)).select(
        "split",
        "id",
        total(F.col("features.values")).cast("int").alias("n_known"),
        F.col("features.indices").alias("clusters"),
        F.col("features.values").cast("array<int>").alias("counts"),
    )


def _stage_unit_vectors(spark: SparkSession, data: Data) -> DataFrame:
    return stage(
        neighbours.unit_vectors(Tables.of(spark, data).read_spread("word_vectors"))
    )


def _to_neighbour_pairs(matches: DataFrame) -> DataFrame:
    return matches.toDF("term", "rank", "neighbor", "cosine")
