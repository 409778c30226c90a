"""Reference SQL (DuckDB) for the final classifier produced by streaming retraining."""

from __future__ import annotations

from reelmood.plans import sql_fragments as sql
from reelmood.plans.deliveries_sql import DELIVERED_LABELED_REVIEWS

STREAM_RETRAIN_CLASSIFIER = sql.build_query(
    """SELECT id, prior + coalesce(evidence, 0) AS log_odds, (log_odds > 0)::INT AS sentiment,
              n_training, (SELECT count(*) FROM ratios) AS n_terms
       FROM docs LEFT JOIN sums USING (k), classes WHERE split = 'test'""",
    docs=sql.reviews("test", labeled=DELIVERED_LABELED_REVIEWS),
    counts=sql.term_counts(sql.PHRASE_WORDS, 3),
    classes="""
        SELECT count(*) AS n_training,
               ln(nullif(sum(sentiment), 0) / nullif(sum(1 - sentiment), 0)) AS prior
        FROM docs WHERE split = 'labeled'""",
    smoothed="""
        SELECT term, 0.1 + sum(tf * (1 - sentiment))::DOUBLE AS negative,
               0.1 + sum(tf * sentiment)::DOUBLE AS positive
        FROM counts JOIN docs USING (k) WHERE split = 'labeled' GROUP BY term""",
    ratios="""
        SELECT term, ln(positive / sum(positive) OVER ()) - ln(negative / sum(negative) OVER ())
               AS ratio FROM smoothed""",
    sums="SELECT k, sum(tf * ratio) AS evidence FROM counts JOIN ratios USING (term) GROUP BY k",
)
