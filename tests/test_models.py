"""Compare model jobs with NumPy models fitted on features from the reference SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from reelmood.plans import (
    features_sql,
    models,
)
from reelmood.plans import sql_fragments as sql
from tests.made_up_tables import generate_table_rows
from tests.support import (
    build_feature_table,
    compute_logistic_scores,
    fit_logistic_regression,
    select_feature_rows,
    sigmoid,
    compute_squared_hinge_margins,
    build_weights_sql,
)

LABELS = pd.Series(
    {
        row[0]: row[1]
        for row in generate_table_rows()["labeled_reviews"]
        if row[1] in (0, 1)
    }
)


def build_raw_tfidf_sql(docs_sql: str) -> str:
    return build_weights_sql(
        docs_sql, sql.build_tfidf_ctes(sql.RAW_WORDS, 2, 10_000, 5)
    )


def test_logistic_coefficients_cover_every_term(spark, made_up):
    features = build_feature_table(made_up, features_sql.TFIDF_WEIGHTS)
    rows = models.logistic_coefficients(spark, made_up).toPandas()
    actual = rows.pivot(index="term", columns="penalty")["coefficient"]
    actual = actual.loc[[*features.columns, "(intercept)"]]
    expected = fit_logistic_regression(
        select_feature_rows(features, "labeled", LABELS.index), LABELS.to_numpy(), 1.0
    )
    assert len(rows) == 2 * len(actual) and np.allclose(
        actual["l2"], expected, atol=1e-4
    )
    assert 0 < np.count_nonzero(actual["l1"]) < len(actual) / 2


def test_explanations_list_top_five_feature_contributions(spark, made_up):
    features = build_feature_table(made_up, features_sql.TFIDF_WEIGHTS)
    params = fit_logistic_regression(
        select_feature_rows(features, "labeled", LABELS.index), LABELS.to_numpy(), 1.0
    )
    explanations = (
        models.explain_predictions(spark, made_up).toPandas().sort_values("rank")
    )
    assert set(explanations["id"]) == set(features.loc["test"].index)
    for review_id, rows in explanations.groupby("id"):
        weights = features.loc["test", review_id]
        contributions = (weights * params[:-1])[weights > 0]
        assert rows["rank"].tolist() == list(range(1, min(len(contributions), 5) + 1))
        assert np.allclose(rows["contribution"], contributions[rows["term"]], atol=1e-4)
        assert np.allclose(
            rows["contribution"].abs(), contributions.abs().nlargest(5), atol=1e-4
        )


def test_top_terms_rank_most_negative_and_most_positive_coefficients(spark, made_up):
    features = build_feature_table(made_up, features_sql.TFIDF_SUBLINEAR_WEIGHTS)
    params = fit_logistic_regression(
        select_feature_rows(features, "labeled", LABELS.index), LABELS.to_numpy(), 1.0
    )
    sorted_coefs = np.sort(params[:-1])
    top_terms = (
        models.top_coefficient_terms(spark, made_up)
        .toPandas()
        .sort_values(["side", "rank"])
    )
    assert np.allclose(
        top_terms["coefficient"],
        [*sorted_coefs[:20], *sorted_coefs[:-21:-1]],
        atol=1e-4,
    )
    expected_coefs = params[features.columns.get_indexer(top_terms["term"])]
    assert np.allclose(top_terms["coefficient"], expected_coefs, atol=1e-4)


def test_class_weights_balance_minority_class(spark, made_up):
    docs_sql = sql.reviews(
        labeled="""SELECT doc_id AS id, quality AS sentiment, text AS review
                   FROM documents LEFT JOIN labels USING (doc_id)"""
    )
    features = build_feature_table(made_up, build_raw_tfidf_sql(docs_sql))
    labels = pd.Series(
        {
            doc_id: label
            for doc_id, label in generate_table_rows()["labels"]
            if label in (0, 1)
        }
    )
    weights = (len(labels) / (2 * labels.map(labels.value_counts()))).to_numpy()
    predictions = (
        models.logistic_class_weighted(spark, made_up).toPandas().sort_values("doc_id")
    )
    x_train = select_feature_rows(features, "labeled", labels.index)
    x_predict = select_feature_rows(features, "labeled", predictions["doc_id"])
    assert np.allclose(predictions["row_weight"].dropna(), weights)
    expected = compute_logistic_scores(x_train, labels.to_numpy(), x_predict, weights)
    assert np.allclose(predictions["probability"], expected, atol=1e-4)


def test_svm_margins_minimise_squared_hinge_loss(spark, made_up):
    features = build_feature_table(made_up, features_sql.TFIDF_PHRASE_WEIGHTS)
    predictions = models.svm_margins(spark, made_up).toPandas()
    x_train = select_feature_rows(features, "labeled", LABELS.index)
    x_test = select_feature_rows(features, "test", predictions["id"])
    margins = compute_squared_hinge_margins(x_train, LABELS.to_numpy(), x_test, c=1.0)
    assert np.allclose(
        predictions[["margin", "probability"]].T, [margins, sigmoid(margins)], atol=1e-4
    )


def test_adaboost_reports_split_term_for_each_round(spark, made_up):
    stumps = models.adaboost_rounds(spark, made_up).collect()
    features = build_feature_table(made_up, features_sql.TFIDF_PHRASE_WEIGHTS)
    weights = np.ones(len(LABELS))
    for stump in stumps:
        above_threshold = (
            select_feature_rows(features[stump.term], "labeled", LABELS.index)
            > stump.threshold
        )
        is_misclassified = (
            np.where(above_threshold, stump.class_high, stump.class_low)
            != LABELS.to_numpy()
        )
        assert stump.error == pytest.approx(
            np.average(is_misclassified, weights=weights)
        )
        weights *= np.exp(stump.alpha * is_misclassified)
    assert [stump["round"] for stump in stumps] == list(range(1, 201))
