"""Jobs that train, score and inspect individual models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmood.learning.gradient_boosting import boost_until_no_gain
from reelmood.learning.history import (
    LossHistory,
    boosting_history,
    history_table,
    logistic_history,
)
from reelmood.learning.linear import Logistic, balanced_weights
from reelmood.learning.saving import save_model
from reelmood.learning.scoring import binarise, logistic, score_rows
from reelmood.learning.text_classifier import TextClassifier
from reelmood.learning.training import FitSpec, Learner, fit_model, fit_models
from reelmood.operators.splits import VALIDATION_FOLD
from reelmood.plans import feature_sets as sets
from reelmood.plans import learners
from reelmood.plans.feature_sets import FeatureBuilder, TermFeatureConfig
from reelmood.plans.learners import build_holdout_set, build_training_set
from reelmood.plans.run import Run
from reelmood.runtime import run_concurrently
from reelmood.sources.storage import Location
from reelmood.sources.tables import Data, Tables

INTERCEPT = "(intercept)"
NUM_TOP_TERMS = 20
NUM_EXPLANATION_TERMS = 5


def fit_text_classifier(
    tables: Tables, config: TermFeatureConfig, learner: Learner
) -> TextClassifier:
    """Fit TF-IDF and a logistic or naive Bayes model on the training reviews."""
    builder = FeatureBuilder(tables)
    features, vocabulary = builder.training_terms(config)
    model = fit_model(build_training_set(features, len(vocabulary)), learner)
    return TextClassifier(builder.cleaner, config.profile, vocabulary, model)


def fit_phrase_bayes(tables: Tables) -> TextClassifier:
    """Fit naive Bayes on n-gram TF-IDF. Used to score the feed because it is cheap to train."""
    return fit_text_classifier(tables, sets.PHRASE_TFIDF, learners.PHRASE_BAYES)


def bayes_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Score the test reviews with naive Bayes on n-gram TF-IDF."""
    tables = Tables.of(spark, data)
    scored_df = fit_phrase_bayes(tables).predict(tables.reviews("test"))
    return scored_df.select("id", "probability", "sentiment")


def svm_margins(spark: SparkSession, data: Data) -> DataFrame:
    """Return linear SVM margins for the test reviews, with sigmoid probabilities for blending."""
    features, vocabulary = FeatureBuilder(Tables.of(spark, data)).terms(
        sets.PHRASE_TFIDF
    )
    model = fit_model(
        build_training_set(features, len(vocabulary)), learners.PHRASE_SVM
    )
    margins = score_rows(sets.select_test_rows(features), {"margin": model})
    return margins.withColumns(
        {"probability": logistic("margin"), "sentiment": binarise("margin", 0)}
    )


def logistic_coefficients(spark: SparkSession, data: Data) -> DataFrame:
    """Return the term coefficients and intercept of L1- and L2-regularised logistic models."""
    features, vocabulary = FeatureBuilder(Tables.of(spark, data)).training_terms(
        sets.RAW_TFIDF
    )
    specs = [
        FitSpec(Logistic(c=1.0, penalty=penalty)) for penalty in learners.PENALTIES
    ]
    models = fit_models(build_training_set(features, len(vocabulary)), specs)

    def build_coefficient_table(spec: FitSpec) -> DataFrame:
        terms = vocabulary.table(coefficient=models[spec].coefficients).select(
            "term", "coefficient"
        )
        intercept = spark.range(1).select(
            F.lit(INTERCEPT), F.lit(models[spec].intercept)
        )
        return terms.union(intercept).select(
            F.lit(spec.learner.penalty).alias("penalty"), "*"
        )

    return reduce(DataFrame.unionByName, map(build_coefficient_table, specs))


def get_top_terms(coefficients: DataFrame, num_terms: int = NUM_TOP_TERMS) -> DataFrame:
    """Return ``side, rank, term, coefficient`` for the most positive and most negative terms."""

    def rank_terms(side: str, sign: int) -> DataFrame:
        sort_keys = [-sign * F.col("coefficient"), F.col("term")]
        rank = F.row_number().over(Window.orderBy(sort_keys))
        top_terms = coefficients.orderBy(sort_keys).limit(num_terms)
        return top_terms.select(
            F.lit(side).alias("side"), rank.alias("rank"), "term", "coefficient"
        )

    return rank_terms("positive", 1).unionByName(rank_terms("negative", -1))


def top_coefficient_terms(spark: SparkSession, data: Data) -> DataFrame:
    """Return the 20 most positive and 20 most negative n-grams by logistic coefficient."""
    builder = FeatureBuilder(Tables.of(spark, data))
    features, vocabulary = builder.training_terms(sets.SUBLINEAR_TFIDF)
    model = fit_model(build_training_set(features, len(vocabulary)), Logistic(c=1.0))
    return get_top_terms(vocabulary.table(coefficient=model.coefficients))


def explain_predictions(spark: SparkSession, data: Data) -> DataFrame:
    """Return each test review's top five contributing terms under the TF-IDF logistic model."""
    tables = Tables.of(spark, data)
    classifier = fit_text_classifier(tables, sets.RAW_TFIDF, Logistic(c=1.0))
    return classifier.explain(tables.reviews("test"), NUM_EXPLANATION_TERMS)


def logistic_class_weighted(spark: SparkSession, data: Data) -> DataFrame:
    """Predict document quality, using balanced class weights to offset class imbalance."""
    tables = Tables.of(spark, data)
    quality_labels = tables.read("labels").filter(F.col("quality").isin(0, 1))
    documents = tables.read_spread("documents").join(quality_labels, "doc_id", "left")
    reviews = documents.select(
        F.when(F.col("quality").isNull(), "test").otherwise("labeled").alias("split"),
        F.col("doc_id").alias("id"),
        F.col("quality").alias("sentiment"),
        F.col("text").alias("review"),
    )
    features, vocabulary = FeatureBuilder(tables).terms(sets.RAW_TFIDF, reviews)
    training_set = build_training_set(features, len(vocabulary))
    model = fit_model(training_set, Logistic(c=1.0, balanced=True))
    class_weights = F.lit(balanced_weights(training_set.class_sizes()).tolist())
    return score_rows(features, {"probability": model}, ["id", "sentiment"]).select(
        F.col("id").alias("doc_id"),
        F.get(class_weights, F.col("sentiment")).alias("row_weight"),
        "probability",
        binarise("probability").alias("predicted"),
    )


def adaboost_rounds(spark: SparkSession, data: Data) -> DataFrame:
    """Return the stump, error and weight for each of 200 AdaBoost rounds on n-gram TF-IDF."""
    features, vocabulary = FeatureBuilder(Tables.of(spark, data)).training_terms(
        sets.PHRASE_TFIDF
    )
    model = fit_model(
        build_training_set(features, len(vocabulary)), learners.PHRASE_ADABOOST
    )
    rows = [
        (round_num, vocabulary.terms[stump.feature], *stump[1:])
        for round_num, stump in enumerate(model.rules, start=1)
    ]
    return spark.createDataFrame(
        rows,
        "round int, term string, threshold double, class_low int, class_high int, "
        "error double, alpha double",
    )


def boosting_early_stop(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Train boosted trees with early stopping on the validation loss.

    Save the best model and return the metrics for every round.
    """
    run = Run(spark, "boosting_early_stop", data, output)
    features, vocabulary = FeatureBuilder(run.tables).training_terms(
        sets.WIDE_SUBLINEAR_TFIDF
    )
    training_set = build_holdout_set(features, len(vocabulary))
    model, round_metrics = boost_until_no_gain(
        training_set,
        learners.DEEP_SUBSAMPLED_GBT,
        VALIDATION_FOLD,
        learners.EARLY_STOPPING_ROUNDS,
    )
    best_round = model.trees.getNumTrees

    def write_artifacts(staging_folder: Location) -> None:
        save_model(model, staging_folder / "trees")
        (staging_folder / "terms").write_table(vocabulary.table())

    run.versions("model").publish(write_artifacts)
    rows = [
        (n, *metrics, n == best_round)
        for n, metrics in enumerate(round_metrics, start=1)
    ]
    return spark.createDataFrame(
        rows,
        "round int, fit_loss double, validation_loss double, validation_accuracy double, "
        "is_best boolean",
    )


def training_loss_history(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Store and return the per-iteration training loss of logistic regression and boosted trees.

    The logistic model uses TF-IDF of the raw reviews; the trees use standardised review vectors.
    """
    run = Run(spark, "training_loss_history", data, output)
    builder = FeatureBuilder(run.tables)

    def compute_logistic_history() -> LossHistory:
        features, _ = builder.training_terms(sets.RAW_TFIDF)
        return logistic_history(build_training_set(features), Logistic(c=1.0))

    def compute_boosting_history() -> LossHistory:
        vectors = builder.add_vectors(
            run.tables.training_reviews(), sets.MEAN_VECTORS, "features"
        )
        features = sets.standardise(vectors.drop("review"))
        return boosting_history(build_training_set(features), learners.VECTOR_BOOSTING)

    history_fns = {
        "logistic": compute_logistic_history,
        "boosted": compute_boosting_history,
    }
    histories = run_concurrently(spark, lambda fn: fn(), history_fns.values())
    return run.store("history", history_table(spark, dict(zip(history_fns, histories))))
