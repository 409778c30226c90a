"""Test that wide feature rows are assigned to splits by id without a sort."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest

from reelmood.operators.lookup import BROADCAST_LIMIT_SETTING
from reelmood.operators.splits import split_by_key, with_folds, with_holdout
from tests.support import get_physical_plan, setting

SCHEMA = "id string, sentiment int, features array<double>"
ROWS = [(f"r{n}", n % 2, [float(n)]) for n in range(30)] + [
    (None, 1, [0.5]),
    ("r0", 1, [1.5]),
]
FOLDS = partial(with_folds, fold=5)


def collect_row_counts(df) -> Counter:
    return Counter(map(repr, df.collect()))


@pytest.mark.parametrize(
    ("split", "limit", "join"),
    [(FOLDS, 10**6, "BroadcastHashJoin"), (with_holdout, 0, "ShuffledHashJoin")],
)
def test_split_by_key_matches_direct_split_without_sort(spark, split, limit, join):
    df = spark.createDataFrame(ROWS if split is FOLDS else ROWS[:-1], SCHEMA)
    with setting(spark, BROADCAST_LIMIT_SETTING, limit):
        result_df = split_by_key(df, split)
    plan = get_physical_plan(result_df)
    assert join in plan and "Sort" not in plan
    assert collect_row_counts(result_df) == collect_row_counts(split(df))


def test_split_by_key_preserves_duplicate_row_counts_and_folds(spark):
    df = spark.createDataFrame(ROWS + ROWS[:7], SCHEMA)
    assert collect_row_counts(split_by_key(df, FOLDS)) == collect_row_counts(FOLDS(df))
