"""Test that cached vectors are read in place even when labels exceed the broadcast limit."""

from __future__ import annotations

from reelmood.operators import lookup
from reelmood.operators.lookup import BROADCAST_LIMIT_SETTING, fits_broadcast
from reelmood.plans import feature_sets
from reelmood.plans.run import Run
from tests.support import assert_same_rows, get_physical_plan, setting


def test_label_join_does_not_shuffle_or_checkpoint_vectors(spark, made_up, monkeypatch):
    run = Run(spark, "search", made_up, None)
    df_class = type(spark.range(0))
    checkpoint_has_features = []
    vectors_df = feature_sets.load_cached_vectors(run, feature_sets.NEGATION_VECTORS)
    expected = feature_sets.standardise_with_labels(
        vectors_df, run.tables, folds=3
    ).toArrow()
    original_checkpoint = df_class.checkpoint
    labels_df = run.tables.training_labels()

    def checkpoint_spy(df):
        checkpoint_has_features.append("features" in df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(lookup, "ROWS_PER_BLOCK", 4)
    with setting(spark, BROADCAST_LIMIT_SETTING, 20 * labels_df.count()):
        assert not fits_broadcast(labels_df)
        result_df = feature_sets.standardise_with_labels(
            vectors_df, run.tables, folds=3
        )
    assert not any(checkpoint_has_features)
    assert "Exchange hashpartitioning" not in get_physical_plan(result_df)
    assert_same_rows(result_df.select(expected.column_names), expected)
