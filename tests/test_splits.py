"""Test that holdout and fold assignments have exact sizes and are deterministic by id."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelmood.operators.splits import with_folds, with_holdout


def test_splits_are_exact_and_deterministic_with_multiple_rows_per_hash_bucket(spark):
    input_df = spark.range(70_001).withColumn(
        "sentiment", (F.col("id") % 7 == 0).cast("int")
    )

    def assign_splits(df):
        return (
            with_holdout(with_folds(df, fold=5)).toPandas().set_index("id").sort_index()
        )

    assignments = assign_splits(input_df)
    assert assignments.equals(
        assign_splits(input_df.orderBy(F.desc("id")).repartition(3))
    )
    assert (assignments["role"] == "validation").sum() == 14_001
    assert set(assignments[assignments["sentiment"] == 0]["fold"].value_counts()) == {
        12_000
    }
    assert 0.15 < (assignments["role"][:1_000] == "validation").mean() < 0.25
