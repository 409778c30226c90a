"""Test that integer-encoded n-gram counts match string n-gram counts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelmood.functions.text import ngrams_up_to
from reelmood.operators.terms import count_ngrams, count_terms
from tests.support import assert_same_rows, get_physical_plan, setting


@pytest.mark.parametrize("batch_rows", [1, 50])
def test_ngrams_are_counted_without_explode(spark, batch_rows):
    rng = random.Random(0)
    token_lists = [
        rng.choices(["a", "b", "cc", "é"], k=rng.randrange(9)) for _ in range(80)
    ]
    rows = [(words,) for words in [*token_lists, [], None, ["a"] * 5, ["a"] * 5]]
    df = spark.createDataFrame(rows, "words array<string>")
    counts_df = count_ngrams(df, F.col("words"), 3)
    assert "Generate" not in get_physical_plan(counts_df)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        assert_same_rows(counts_df, count_terms(df, ngrams_up_to(F.col("words"), 3)))
