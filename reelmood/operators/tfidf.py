"""Bag-of-words and TF-IDF features.

Fitting is one aggregation and a top-k. The vocabulary size is bounded by its settings, so applying
it is a JVM-side projection that never shuffles the reviews. Features are Spark ML sparse vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmood.functions import arrays as A
from reelmood.functions.text import ngrams_up_to
from reelmood.functions.vectors import sparse_vector, active_entries
from reelmood.operators.terms import count_heavy_hitters, count_terms, smoothed_idf
from reelmood.runtime import stage

# At or above this row count, a second pass over the text is cheaper than shuffling all n-grams.
SIEVED_ROWS = 50_000
BUCKETS_PER_TERM = 4


@dataclass(frozen=True)
class TermSettings:
    """Settings for selecting the most frequent terms within the document frequency limits."""

    max_terms: int
    max_ngram: int = 1
    min_df: int = 1
    max_df_share: float = 1.0
    sublinear: bool = False


def select_terms(counts: DataFrame, n_docs: int, settings: TermSettings) -> DataFrame:
    """Return ``term, term_index, occurrences, df, idf`` for the top terms, indexed in term order."""
    # Use exact arithmetic: in floating point, 0.7 * 90 is slightly less than 63.
    max_doc_freq = int(Fraction(str(settings.max_df_share)) * n_docs)
    selected_df = (
        counts.filter(F.col("df").between(settings.min_df, max_doc_freq))
        .orderBy(F.desc("occurrences"), "term")
        .limit(settings.max_terms)
    )
    # The unpartitioned window is safe because it covers at most max_terms rows.
    return selected_df.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
        "occurrences",
        "df",
        smoothed_idf(F.col("df"), n_docs).alias("idf"),
    )


def build_vocabulary(training: DataFrame, settings: TermSettings) -> DataFrame:
    """Build the :func:`select_terms` table from the ``tokens`` of the training rows.

    For a large corpus, rare n-grams are pruned before counting. If a pruned term could have been
    selected, this falls back to counting all terms, so the result is always exact.
    """
    terms = ngrams_up_to(F.col("tokens"), settings.max_ngram)
    n_docs = training.count()
    if settings.max_terms and settings.max_ngram > 1 and n_docs >= SIEVED_ROWS:
        counts_df, upper_bound = count_heavy_hitters(
            training, terms, BUCKETS_PER_TERM * settings.max_terms
        )
        selected_df = stage(select_terms(counts_df, n_docs, settings))
        above_bound_df = selected_df.filter(F.col("occurrences") > upper_bound)
        if (
            upper_bound < settings.min_df
            or above_bound_df.count() == settings.max_terms
        ):
            return selected_df
    return select_terms(count_terms(training, terms), n_docs, settings)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Fitted terms in index order and their IDF weights, used to vectorise a ``tokens`` column."""

    spark: SparkSession
    settings: TermSettings
    terms: list[str]
    idf: np.ndarray

    @classmethod
    def fit(cls, training: DataFrame, settings: TermSettings) -> Vocabulary:
        return cls.from_table(build_vocabulary(training, settings), settings)

    @classmethod
    def from_table(cls, table: DataFrame, settings: TermSettings) -> Vocabulary:
        """Load a vocabulary from a ``term, term_index, idf`` table of at most ``max_terms`` rows."""
        rows = table.select("term", "term_index", "idf").toArrow().sort_by("term_index")
        return cls(
            table.sparkSession,
            settings,
            rows["term"].to_pylist(),
            rows["idf"].to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.terms)

    def table(self, **extra_columns: np.ndarray) -> DataFrame:
        """Return a DataFrame of ``term, term_index, idf`` and any extra per-term columns."""
        columns = {
            "term": pa.array(self.terms, pa.string()),
            "term_index": np.arange(len(self), dtype=np.int32),
            "idf": self.idf,
        }
        return self.spark.createDataFrame(pa.table(columns | extra_columns))

    def counts(self, df: DataFrame, output: str = "features") -> DataFrame:
        """Replace ``tokens`` with a vector of vocabulary term counts."""
        if not self.terms:
            return df.withColumn(output, sparse_vector(0, F.array(), F.array())).drop(
                "tokens"
            )
        ngrams_df = df.withColumn(
            "tokens", ngrams_up_to(F.col("tokens"), self.settings.max_ngram)
        )
        counts_df = self._counter.transform(ngrams_df).withMetadata("_counts", {})
        return counts_df.withColumn(output, F.col("_counts")).drop("tokens", "_counts")

    def weights(self, df: DataFrame, output: str = "features") -> DataFrame:
        """Replace ``tokens`` with an L2-normalised TF-IDF vector."""
        df = self.counts(df, output)
        if self.settings.sublinear:
            counts = active_entries(output)
            sublinear_tf = F.transform(counts["values"], lambda count: 1 + F.log(count))
            df = df.withColumn(
                output, sparse_vector(len(self), counts["indices"], sublinear_tf)
            )
        return _transform_column(
            Normalizer(), _scale_vectors(df, output, self.idf), output
        )

    def contributions(
        self, df: DataFrame, coefficients: np.ndarray, output: str = "features"
    ) -> DataFrame:
        """Replace ``tokens`` with a ``struct<indices, values>`` of weights times coefficients."""
        products_df = _scale_vectors(self.weights(df, output), output, coefficients)
        return products_df.withColumn(output, active_entries(output))

    def weighted_sum(
        self, df: DataFrame, coefficients: np.ndarray, output: str
    ) -> DataFrame:
        """Replace ``tokens`` with the dot product of :meth:`weights` and ``coefficients``."""
        contributions_df = self.contributions(df, coefficients, output)
        return contributions_df.withColumn(output, A.total(F.col(output)["values"]))

    def by_term(self, df: DataFrame, value_col: str, *keep: str) -> DataFrame:
        """Explode sparse ``features`` into ``keep``, ``term``, ``term_index`` and ``value_col``."""
        unpacked_df = df.withColumn("features", active_entries("features"))
        entries = F.arrays_zip(F.col("features.indices"), F.col("features.values"))
        exploded_df = A.explode_rows(unpacked_df, entries, "entry", *keep).select(
            *keep,
            F.col("entry.indices").alias("term_index"),
            F.col("entry.values").alias(value_col),
        )
        joined_df = exploded_df.join(F.broadcast(self.table()), "term_index")
        return joined_df.select(*keep, "term", "term_index", value_col)

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        # CountVectorizerModel.from_vocabulary would make one call to the JVM per term.
        jvm = self.spark._jvm
        terms = jvm.java.util.regex.Pattern.compile("\n").split("\n".join(self.terms))
        model = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
        )
        return model.setInputCol("tokens").setOutputCol("_counts")


def _scale_vectors(df: DataFrame, column: str, factors: np.ndarray) -> DataFrame:
    """Scale vectors element-wise. No-op for an empty vocabulary, whose vectors Spark ML rejects."""
    scaler = ElementwiseProduct(scalingVec=Vectors.dense(factors))
    return _transform_column(scaler, df, column) if len(factors) else df


def _transform_column(
    transformer: Transformer, df: DataFrame, column: str
) -> DataFrame:
    transformed_df = transformer.setInputCol(column).setOutputCol("_new").transform(df)
    return transformed_df.withColumn(column, F.col("_new")).drop("_new")
