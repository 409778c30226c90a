"""Test that mean review vectors are computed in batch slices and stay aligned with their rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelmood.operators import review_vectors


@pytest.fixture(autouse=True)
def room_for_one_slice(monkeypatch):
    original_sums_by_row = review_vectors._sums_by_row

    def sum_with_row_limit(vectors, tokens, offsets):
        if len(offsets) > 1_001:
            raise MemoryError(f"{len(offsets) - 1} rows at once")
        return original_sums_by_row(vectors, tokens, offsets)

    monkeypatch.setattr(review_vectors, "_sums_by_row", sum_with_row_limit)


def test_mean_vectors_are_computed_in_bounded_slices(spark):
    term = F.col("id").cast("string")
    vector = F.array(F.col("id").cast("float"))
    embedding_df = spark.range(2_500).select(term.alias("term"), vector.alias("vector"))
    df = spark.range(2_500, numPartitions=1).withColumn(
        "tokens", F.array(term, F.lit("?"))
    )
    means = review_vectors.compute_mean_vectors(df, embedding_df).collect()
    assert [tuple(row) for row in means] == [(n, 1, [float(n)]) for n in range(2_500)]


def test_reviews_without_known_words_stay_aligned_across_slices(spark):
    embedding_df = spark.range(1).select(
        F.lit("good").alias("term"), F.lit([2.0]).alias("vector")
    )
    tokens = F.array_repeat(F.lit("good"), (F.col("id") % 3).cast("int"))
    df = spark.range(2_001, numPartitions=1).withColumn("tokens", tokens)
    means = review_vectors.compute_mean_vectors(df, embedding_df).collect()
    assert [tuple(row) for row in means] == [
        (n, n % 3, [2.0 * (n % 3 > 0)]) for n in range(2_001)
    ]
