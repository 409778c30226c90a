"""Test that rare words are joined to their lookup values without a sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelmood.operators import lookup
from reelmood.operators.lookup import BROADCAST_LIMIT_SETTING, ROW_KEY, sum_by_row
from tests.support import get_physical_plan, setting


def test_rare_words_use_hash_join_with_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(lookup, "RARE_WORD_BYTES_PER_TASK", 430, raising=False)
    word = (F.col("id") + 100).cast("string").alias("word")
    lookup_df = spark.range(90).select(word, F.col("id") / 4, "id")
    words_df = spark.range(100).select((F.col("id") % 3).alias(ROW_KEY), word)
    with setting(spark, BROADCAST_LIMIT_SETTING, 4_000):
        totals_df = sum_by_row(words_df, lookup_df)
    plan = get_physical_plan(totals_df)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert ", 9), REPARTITION_BY_NUM" in plan
    assert dict(totals_df.collect()) == {
        key: sum(range(key, 90, 3)) / 4 for key in range(3)
    }
