"""Learner configurations shared across jobs, with training, tuning and prediction helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.learning.adaboost import AdaBoost
from reelmood.learning.bayes import NaiveBayes
from reelmood.learning.binned_trees import BinnedForestModel
from reelmood.learning.ensembles import Stack
from reelmood.learning.forest import Forest, ForestModel
from reelmood.learning.gradient_boosting import GradientBoosted
from reelmood.learning.least_squares import Svm
from reelmood.learning.linear import Logistic
from reelmood.learning.scoring import binarise, score_rows
from reelmood.learning.selection import select_best_trial, count_correct, cross_validate
from reelmood.learning.training import FitSpec, Learner, Model, TrainingSet, fit_models
from reelmood.operators.splits import (
    VALIDATION_FOLD,
    assign_holdout_fold,
    split_by_key,
    with_folds,
    with_holdout,
)
from reelmood.plans.feature_sets import select_test_rows, select_training_rows
from reelmood.plans.run import Run

PENALTIES = ("l1", "l2")
EARLY_STOPPING_ROUNDS = 20

PHRASE_LOGISTIC = Logistic(c=10.0)
PHRASE_SVM = Svm(c=1.0)
PHRASE_BAYES = NaiveBayes(alpha=0.1)
PHRASE_ADABOOST = AdaBoost(rounds=200, rate=0.1)
PHRASE_FOREST = Forest(trees=200, depth=20)
WORD_COUNT_FOREST = Forest(trees=100)
VECTOR_BOOSTING = GradientBoosted(trees=200, depth=3, rate=0.1)

LARGE_LEAF_GBT = GradientBoosted(trees=500, depth=5, rate=0.1, min_leaf_rows=20)
# Approximates an L2 leaf penalty of 1, which would more than halve the value of a leaf with fewer
# than four rows.
SMALL_LEAF_GBT = replace(LARGE_LEAF_GBT, min_leaf_rows=4)

_SUBSAMPLING_PARAMS = {"rate": 0.05, "row_share": 0.8, "feature_share": 0.8}
DEEP_SUBSAMPLED_GBT = replace(LARGE_LEAF_GBT, depth=8, **_SUBSAMPLING_PARAMS)
PRUNED_SUBSAMPLED_GBT = replace(
    SMALL_LEAF_GBT, depth=6, min_gain=0.1, **_SUBSAMPLING_PARAMS
)

LINEAR_BASE_LEARNERS: dict[str, Learner] = {
    "logistic_probability": PHRASE_LOGISTIC,
    "svm_margin": PHRASE_SVM,
    "bayes_probability": PHRASE_BAYES,
}
ALL_BASE_LEARNERS: dict[str, Learner] = LINEAR_BASE_LEARNERS | {
    "boosted_a_probability": LARGE_LEAF_GBT,
    "boosted_b_probability": SMALL_LEAF_GBT,
    "forest_probability": PHRASE_FOREST,
    "adaboost_probability": PHRASE_ADABOOST,
}
STACKED_ENSEMBLE = Stack(
    bases=(
        ("logistic_probability", PHRASE_LOGISTIC),
        ("svm_margin", PHRASE_SVM),
        ("boosted_a_probability", replace(LARGE_LEAF_GBT, trees=300)),
        ("boosted_b_probability", replace(SMALL_LEAF_GBT, trees=300)),
    ),
    final=Logistic(c=100.0),
)


def build_training_set(
    features: DataFrame,
    num_features: int | None = None,
    folds: int = 0,
    features_col: str = "features",
    staged: bool = True,
    reuse_folds: bool = False,
) -> TrainingSet:
    """Build a training set from a feature table, optionally split into stratified ``folds``.

    With ``staged=False``, already materialised features are read directly from their source. With
    ``reuse_folds``, an existing ``fold`` column is used instead of assigning new folds.
    """
    fold_cols = ["fold"] if reuse_folds and "fold" in features.columns else []
    training_df = select_training_rows(features).select(
        "id", "sentiment", *fold_cols, F.col(features_col).alias("features")
    )
    if folds and not fold_cols:
        training_df = split_by_key(
            training_df, partial(with_folds, fold=folds), stage_moved=not staged
        )
    return TrainingSet(training_df, num_features, staged)


def build_holdout_set(
    features: DataFrame, num_features: int | None = None, staged: bool = True
) -> TrainingSet:
    """Build a training set from a feature table, holding out 20% as ``VALIDATION_FOLD``."""
    training_df = select_training_rows(features).select("id", "sentiment", "features")
    split_df = split_by_key(training_df, with_holdout, stage_moved=not staged)
    return TrainingSet(assign_holdout_fold(split_df), num_features, staged)


def tune_with_holdout(
    run: Run, training_set: TrainingSet, learner: Learner, **param_grid: Sequence
) -> tuple[Model, dict[str, Any]]:
    """Tune on the non-holdout rows, evaluate the best learner on the holdout, and refit on all."""
    tuning_df = training_set.rows.filter(F.col("fold") != VALIDATION_FOLD)
    cv_df = split_by_key(
        tuning_df, partial(with_folds, fold=5), stage_moved=not training_set.is_staged
    )
    cv_set = TrainingSet(cv_df, training_set.size, training_set.is_staged)
    best_trial = select_best_trial(cross_validate(cv_set, learner, **param_grid))
    best_learner = replace(learner, **best_trial.settings)
    holdout_spec = FitSpec(best_learner, VALIDATION_FOLD)
    final_spec = FitSpec(best_learner)
    models = fit_models(training_set, [holdout_spec, final_spec])
    num_correct = count_correct(training_set, models[holdout_spec], VALIDATION_FOLD)
    metrics = best_trial.summary() | {
        "validation_accuracy": num_correct / training_set.fold_size(VALIDATION_FOLD)
    }
    run.report(**metrics)
    return models[final_spec], metrics


def predict_test_rows(
    features: DataFrame, model: Model, metrics: Mapping[str, Any] | None = None
) -> DataFrame:
    """Return ``id, probability, sentiment`` for the test rows, plus ``metrics`` as literals."""
    scored_df = score_rows(select_test_rows(features), {"probability": model})
    return add_literal_columns(
        scored_df.withColumn("sentiment", binarise("probability")), metrics or {}
    )


def report_forest_params(run: Run, models: Mapping[str, Model]) -> None:
    """Report the effective hyperparameters of each random forest in ``models``."""
    forest_types = ForestModel, BinnedForestModel
    forests = {
        name: model for name, model in models.items() if isinstance(model, forest_types)
    }
    run.report(forests={name: forest.summary() for name, forest in forests.items()})


def add_literal_columns(df: DataFrame, literals: Mapping[str, Any]) -> DataFrame:
    return df.select(
        "*", *(F.lit(value).alias(name) for name, value in literals.items())
    )
