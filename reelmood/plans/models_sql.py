"""Reference SQL (DuckDB) for naive Bayes, the only closed-form model, and its ROC curve."""

from __future__ import annotations

from reelmood.plans import sql_fragments as sql
from reelmood.plans.deliveries_sql import DELIVERED_LABELED_REVIEWS

BAYES_SCORES = sql.build_query(
    """SELECT id, probability, (probability > 0.5)::INT AS sentiment
       FROM scored WHERE split = 'test'""",
    docs=sql.reviews("labeled", "test"),
    **sql.BAYES_CTES,
)

ROC_CURVE = sql.build_query(
    """SELECT row_number() OVER downwards AS point, threshold,
              (sum(positives) OVER downwards)::BIGINT AS true_positives,
              (sum(negatives) OVER downwards)::BIGINT AS false_positives,
              true_positives / nullif(sum(positives) OVER (), 0) AS true_positive_rate,
              false_positives / nullif(sum(negatives) OVER (), 0) AS false_positive_rate,
              true_positives / (true_positives + false_positives) AS precision,
              (SELECT avg((sign(a.threshold - b.threshold) + 1) / 2) FROM answers a, answers b
               WHERE a.sentiment = 1 AND b.sentiment = 0) AS auc
       FROM scores WINDOW downwards AS (ORDER BY threshold DESC)""",
    docs=sql.reviews("labeled", delivered=DELIVERED_LABELED_REVIEWS),
    **sql.BAYES_CTES,
    answers="SELECT round(probability, 9) AS threshold, * FROM scored WHERE split = 'delivered'",
    scores="""SELECT threshold, sum(sentiment) AS positives, sum(1 - sentiment) AS negatives
              FROM answers GROUP BY threshold""",
)
