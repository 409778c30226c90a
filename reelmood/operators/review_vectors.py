"""Dense review features: mean-pooled word embeddings and feature standardisation."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.arrays import constant_vector, explode_rows
from reelmood.functions.batches import (
    matrix_to_lists,
    iter_slices,
    build_word_index,
    list_offsets,
    lengths_to_offsets,
    lookup_positions,
    lists_to_matrix,
)
from reelmood.operators.lookup import ROW_KEY, fits_broadcast, join_lookup, with_row_key
from reelmood.operators.tfidf import Vocabulary
from reelmood.runtime import share

TOKENS_PER_BATCH = 1_024


def vector_length(embedding: DataFrame) -> int:
    """Return the embedding dimension of a ``term, vector`` table."""
    first_row = embedding.select(F.size("vector")).first()
    if first_row is None:
        raise ValueError("the embedding holds no words")
    return first_row[0]


def weighted_mean(vector: Column, weight: Column) -> Column:
    """Aggregate an array column into its weighted mean, with map-side partial aggregation."""
    return vector_to_array(
        Summarizer.mean(array_to_vector(vector), weight.cast("double"))
    )


def apply_embedding_weights(
    embedding: DataFrame,
    vocabulary: Vocabulary,
    factors: Mapping[str, float] | None = None,
) -> DataFrame:
    """Scale each word vector by its IDF and its entry in ``factors``, both defaulting to 1.

    Weighting the embedding once is cheaper than weighting every token of the corpus.
    """
    weight = F.coalesce("idf", F.lit(1.0))
    if factors:
        factor_map = F.create_map(
            *(F.lit(item) for entry in factors.items() for item in entry)
        )
        weight = weight * F.coalesce(
            F.try_element_at(factor_map, F.col("term")), F.lit(1.0)
        )
    joined_df = embedding.join(F.broadcast(vocabulary.table()), "term", "left")
    scaled = F.zip_with(
        "vector", F.array_repeat(weight, F.size("vector")), lambda x, w: x * w
    )
    return joined_df.select("term", scaled.alias("vector"))


def compute_mean_vectors(
    frame: DataFrame,
    embedding: DataFrame,
    output: str = "vector",
    dimensions: int | None = None,
) -> DataFrame:
    """Replace ``tokens`` with the count (``n_known``) and mean vector of in-vocabulary tokens.

    Rows with none get a zero vector. ``dimensions`` is only needed if the embedding may be empty.
    """
    embedding = embedding.select("term", "vector")
    dimensions = dimensions or vector_length(embedding)
    compute_mean = _mean_by_broadcast if fits_broadcast(embedding) else _mean_by_join
    columns = {"n_known": F.col("_mean.n_known"), output: F.col("_mean.vector")}
    return (
        compute_mean(frame, embedding, dimensions)
        .withColumns(columns)
        .drop("tokens", "_mean")
    )


def _mean_by_broadcast(
    frame: DataFrame, embedding: DataFrame, dimensions: int
) -> DataFrame:
    table = embedding.toArrow()
    matrix = lists_to_matrix(table["vector"]).reshape(-1, dimensions)
    broadcast_embedding = share(
        frame.sparkSession, (build_word_index(table["term"]), matrix)
    )

    def compute_batch_means(tokens: pa.Array) -> pa.Array:
        word_index, vectors = broadcast_embedding.value
        positions = lookup_positions(word_index, tokens.flatten())
        offsets = lengths_to_offsets(positions >= 0)[list_offsets(tokens)]
        known_positions = positions[positions >= 0]
        sums = _sums_by_row(vectors, known_positions, offsets)
        n_known = np.diff(offsets).astype(np.int32)
        means = matrix_to_lists(sums / np.maximum(n_known, 1)[:, None])
        return pa.StructArray.from_arrays(
            [pa.array(n_known), means], ["n_known", "vector"]
        )

    @F.arrow_udf("n_known int, vector array<double>")
    def mean_vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(compute_batch_means, iter_slices(batches))

    return frame.withColumn("_mean", mean_vector("tokens"))


def _sums_by_row(
    vectors: np.ndarray, tokens: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum the token vectors of each row, processing long rows in batches."""
    sums = np.zeros((len(bounds) - 1, vectors.shape[1]))
    for row_sum, (row_start, row_end) in zip(sums, pairwise(bounds.tolist())):
        for start in range(row_start, row_end, TOKENS_PER_BATCH):
            batch = tokens[start : min(start + TOKENS_PER_BATCH, row_end)]
            row_sum += vectors.take(batch, axis=0).sum(axis=0, dtype=np.float64)
    return sums


def _mean_by_join(frame: DataFrame, embedding: DataFrame, dimensions: int) -> DataFrame:
    keyed_df = with_row_key(frame)
    counts_df = (
        explode_rows(keyed_df, F.col("tokens"), "term", ROW_KEY)
        .groupBy(ROW_KEY, "term")
        .count()
    )
    mean = F.struct(
        F.sum("count").cast("int").alias("n_known"),
        weighted_mean(F.col("vector"), F.col("count")).alias("vector"),
    )
    means_df = (
        join_lookup(counts_df, embedding, "term", spread_by=ROW_KEY)
        .groupBy(ROW_KEY)
        .agg(mean.alias("_mean"))
    )
    zeros = F.array_repeat(F.lit(0.0), dimensions)
    mean_or_zero = F.coalesce(
        "_mean", F.struct(F.lit(0).alias("n_known"), zeros.alias("vector"))
    )
    return (
        keyed_df.join(means_df, ROW_KEY, "left")
        .withColumn("_mean", mean_or_zero)
        .drop(ROW_KEY)
    )


@dataclass(frozen=True, eq=False)
class Standardiser:
    """Standardises each dimension by its mean and population standard deviation (1 if constant)."""

    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def fit(cls, training: DataFrame, vector: str) -> Standardiser:
        value = F.col("value")
        is_constant = F.min(value) == F.max(value)
        stats = (
            explode_rows(training, F.col(vector), "value")
            .groupBy("position")
            .agg(
                F.when(is_constant, F.min(value)).otherwise(F.avg(value)).alias("mean"),
                F.when(is_constant, 1.0)
                .otherwise(F.stddev_pop(value))
                .alias("deviation"),
            )
            .toArrow()
            .sort_by("position")
        )
        if not len(stats):
            raise ValueError("there are no training rows to take the scaling from")
        return cls(stats["mean"].to_numpy(), stats["deviation"].to_numpy())

    def scale(self, vector: Column) -> Column:
        centred = F.zip_with(
            vector, constant_vector(self.mean), lambda value, mean: value - mean
        )
        return F.zip_with(
            centred, constant_vector(self.deviation), lambda value, std: value / std
        )
