"""Registry of jobs and their input tables, keyed by job name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from reelmood.plans import (
    cleaning,
    corpus,
    deliveries,
    embeddings,
    encoded_jobs,
    evaluation,
    features,
    feed,
    mixed_jobs,
    models,
    staged_jobs,
    term_jobs,
    vector_jobs,
)
from reelmood.plans.run import Run
from reelmood.sources.tables import Tables
from reelmood.streaming import deliveries as delivery_stream
from reelmood.streaming import feed as feed_stream
from reelmood.streaming import retraining

LABELED = "labeled_reviews"
TEST = "test_reviews"
UNLABELED = "unlabeled_reviews"
STOPS = "stop_words"
NOUNS = "noun_lexicon"
VECTORS = "word_vectors"


@dataclass(frozen=True)
class Job:
    function: Callable[..., DataFrame]
    reads: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.function.__name__

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.function).splitlines()[0]

    @property
    def stores_results(self) -> bool:
        return self.accepts("output")

    @property
    def submits(self) -> bool:
        """Whether the job trains on labelled reviews and writes submissions for test reviews."""
        return "predict" in self.name.split("_")

    def accepts(self, option: str) -> bool:
        return option in inspect.signature(self.function).parameters

    def run(self, tables: Tables, output: str, **options: Any) -> DataFrame:
        """Run the job, writing to ``<output>/<name>/result`` unless it writes its own output."""
        if self.stores_results:
            return self.function(tables.spark, tables, output, **options)
        run = Run(tables.spark, self.name, tables, output)
        return run.store("result", self.function(tables.spark, tables, **options))


_JOBS_BY_INPUTS = {
    (LABELED,): [evaluation.holdout_split, evaluation.stratified_folds],
    (LABELED, STOPS): [
        features.tfidf_vocabulary,
        models.logistic_coefficients,
        models.adaboost_rounds,
        evaluation.out_of_fold_scores,
        evaluation.compare_learners,
        evaluation.roc_curve,
    ],
    (LABELED, STOPS, NOUNS): [
        models.top_coefficient_terms,
        models.boosting_early_stop,
        evaluation.logistic_grid_scores,
        evaluation.compare_cleaning_profiles,
    ],
    (LABELED, STOPS, VECTORS): [models.training_loss_history],
    (LABELED, TEST): [
        cleaning.strip_html,
        cleaning.clean_phrase,
        cleaning.tokenize_words,
    ],
    (LABELED, TEST, "word_pieces"): [
        cleaning.encode_fixed_length,
        encoded_jobs.score_encoded_batches,
    ],
    (LABELED, TEST, STOPS): [
        cleaning.clean_bow,
        cleaning.clean_letters,
        cleaning.clean_negation,
        cleaning.clean_marks,
        features.bag_of_words,
        features.tfidf_weights,
        features.tfidf_phrase_weights,
        features.tfidf_accent_folded,
        models.explain_predictions,
        models.bayes_scores,
        models.svm_margins,
        term_jobs.predict_bow_forest,
        term_jobs.predict_tfidf_logistic,
        term_jobs.predict_tfidf_logistic_search,
        term_jobs.predict_two_model_vote,
        term_jobs.predict_phrase_majority_vote,
        term_jobs.predict_phrase_linear_models,
        term_jobs.predict_stack_with_bayes,
        term_jobs.predict_stack_final,
        term_jobs.predict_stack_passthrough,
        staged_jobs.search_model_stages,
    ],
    (LABELED, TEST, STOPS, NOUNS): [
        cleaning.clean_full,
        cleaning.clean_lemma,
        cleaning.clean_stem,
        features.tfidf_sublinear_weights,
        term_jobs.predict_sublinear_logistic,
        term_jobs.predict_sublinear_boosting,
    ],
    (LABELED, TEST, STOPS, VECTORS): [
        features.review_vector_mean,
        features.review_vector_idf,
        features.standardize_vectors,
        features.fuse_features,
        features.feature_cache,
        embeddings.bag_of_centroids,
        vector_jobs.predict_vector_logistic,
        vector_jobs.predict_vector_logistic_cached,
        vector_jobs.predict_vector_logistic_resumed,
        vector_jobs.predict_vector_logistic_idf,
        vector_jobs.predict_vector_boosting_search,
        vector_jobs.predict_centroid_forests,
        vector_jobs.predict_centroid_forests_best_of_ten,
        mixed_jobs.predict_logistic_and_forest,
        mixed_jobs.predict_four_models,
        mixed_jobs.predict_tuned_blend,
        staged_jobs.predict_from_saved_models,
    ],
    (LABELED, TEST, STOPS, VECTORS, NOUNS): [
        corpus.embedding_coverage,
        features.review_vector_lexicon,
        vector_jobs.predict_vector_logistic_lemmas,
        vector_jobs.predict_vector_logistic_lexicon,
        vector_jobs.predict_vector_logistic_holdout,
    ],
    (LABELED, UNLABELED): [
        corpus.sentence_corpus,
        corpus.split_sentences_learned,
        corpus.subsample_frequent_words,
        corpus.context_pairs,
        embeddings.train_word_vectors,
        embeddings.train_cooccurrence_vectors,
    ],
    (LABELED, UNLABELED, NOUNS): [embeddings.train_word_vectors_large],
    (LABELED, UNLABELED, STOPS): [
        feed.score_with_saved_model,
        feed.film_sentiment,
        feed_stream.stream_score_reviews,
        feed_stream.stream_film_daily_sentiment,
    ],
    (LABELED, TEST, UNLABELED): [
        corpus.corpus_profile,
        corpus.stem_map,
        corpus.encode_corpus_vocabulary,
    ],
    (LABELED, TEST, UNLABELED, NOUNS): [corpus.lemma_map, corpus.induce_lemma_map],
    (LABELED, TEST, UNLABELED, STOPS): [
        corpus.ngram_counts,
        corpus.approx_top_phrases,
        corpus.approx_vocabulary_size,
        vector_jobs.embed_then_predict,
    ],
    (LABELED, TEST, UNLABELED, STOPS, NOUNS): [
        vector_jobs.predict_vector_logistic_stemmed
    ],
    (UNLABELED, STOPS): [feed_stream.stream_term_statistics],
    (UNLABELED, STOPS, VECTORS): [feed.feature_cache_merge],
    (VECTORS,): [
        embeddings.store_unit_vectors,
        embeddings.nearest_words,
        embeddings.approx_nearest_words,
        embeddings.explore_word_vectors,
        embeddings.word_clusters,
        embeddings.word_clusters_best_of_ten,
    ],
    (VECTORS, "word_probes"): [
        embeddings.probe_similar_words,
        embeddings.probe_odd_one_out,
    ],
    ("documents",): [corpus.fold_accents],
    ("documents", "labels", STOPS): [models.logistic_class_weighted],
    ("review_lines", TEST, STOPS): [retraining.stream_retrain_classifier],
    ("review_lines",): [delivery_stream.stream_ingest_review_files],
    # These jobs discover their own input, either text files or a table of lines.
    (): [deliveries.ingest_review_files, deliveries.preview_review_files],
}

JOBS = {
    function.__name__: Job(function, input_tables)
    for input_tables, functions in _JOBS_BY_INPUTS.items()
    for function in functions
}


def find_job(name: str) -> Job:
    if name not in JOBS:
        raise ValueError(
            f"unknown job {name!r}; the jobs are: {', '.join(sorted(JOBS))}"
        )
    return JOBS[name]


def require_inputs(missing: Iterable[str]) -> None:
    """Raise ``FileNotFoundError`` if ``missing`` contains any input names."""
    if names := ", ".join(missing):
        raise FileNotFoundError(f"the job lacks its input: {names}")
