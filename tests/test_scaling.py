"""Test that query plans scale to large inputs and non-broadcast fallbacks return the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelmood.catalog import JOBS
from reelmood.operators import cleaning
from reelmood.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_lookup,
)
from reelmood.operators.versions import number_duplicates
from reelmood.sources import tables
from tests.statements import STATEMENTS
from tests.support import assert_same_rows, get_physical_plan, run_sql, setting


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-table read path, which skips the initial repartition."""
    monkeypatch.setattr(tables, "SMALL_BYTES_PER_CORE", 0)


@pytest.mark.parametrize(
    "job",
    [
        "context_pairs",
        "probe_odd_one_out",
        "encode_corpus_vocabulary",
        "split_sentences_learned",
    ],
)
def test_word_lookups_fall_back_to_join_above_broadcast_limit(
    spark, made_up, monkeypatch, job
):
    monkeypatch.setattr(cleaning, "INLINE_STOP_WORDS", 3)
    with setting(spark, BROADCAST_LIMIT_SETTING, 0):
        result_df = JOBS[job].function(spark, made_up)
        assert "Python" not in get_physical_plan(result_df)
        assert_same_rows(result_df, run_sql(made_up, STATEMENTS[job]))


def test_fits_broadcast_measures_table_size(spark):
    lookup_df = spark.range(100).select(F.repeat(F.lit("x"), 1_000).alias("word"))
    assert fits_broadcast(lookup_df)
    with setting(spark, BROADCAST_LIMIT_SETTING, 100_000):
        assert not fits_broadcast(lookup_df)


def test_skewed_join_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(9_000).withColumn("word", F.col("id") * (F.col("id") % 2))
    lookup_df = spark.range(5_000).select(
        F.col("id").alias("word"), (-F.col("id")).alias("value")
    )
    with (
        setting(spark, BROADCAST_LIMIT_SETTING, 0),
        setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        joined_df = join_lookup(
            skewed_df, lookup_df, "word", spread_by="id", how="left"
        )
        actual = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(actual) == 9_000 and actual["value"].count() == 7_000
    assert actual["task"].value_counts().max() < 9_000 / 4


def test_duplicates_are_numbered_consecutively_across_chunks(spark):
    df = spark.createDataFrame(
        [("hot",)] * 25 + [(None,)] * 10 + [("one",)], "text string"
    )
    numbered_rows = number_duplicates(df, chunk_size=10).collect()
    for text, count in {"hot": 25, None: 10, "one": 1}.items():
        assert sorted(row["copy"] for row in numbered_rows if row.text == text) == list(
            range(count)
        )


@pytest.mark.parametrize("job", ["bayes_scores", "svm_margins"])
def test_scoring_runs_in_single_jvm_pass_without_shuffle(
    spark, made_up, as_if_large, job
):
    plan = get_physical_plan(JOBS[job].function(spark, made_up))
    assert "Python" not in plan and "Arrow" not in plan
    assert "partitioning(" not in plan and "RoundRobin" not in plan
    assert plan.count("script|style") <= plan.count("FileScan")
