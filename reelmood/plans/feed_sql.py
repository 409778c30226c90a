"""Reference SQL (DuckDB) for the batch jobs on the feed."""

from __future__ import annotations

from reelmood.plans import sql_fragments as sql

FILM_SENTIMENT = sql.build_query(
    """
    SELECT film_id, count(*) AS n_reviews, count(*) FILTER (probability > 0.5) AS n_positive,
           avg(probability) AS mean_probability
    FROM scored WHERE film_id IS NOT NULL GROUP BY film_id
    """,
    docs=sql.reviews("labeled", feed=sql.LATEST_REVIEWS),
    **sql.BAYES_CTES,
)

FEATURE_CACHE_MERGE = sql.build_query(
    """SELECT id, posted_at AT TIME ZONE 'UTC' AS posted_at, n_known, vector
       FROM docs JOIN vectors USING (k)""",
    docs=sql.reviews(feed=sql.LATEST_REVIEWS),
    vectors=sql.mean_vectors(sql.NEGATION_WORDS),
)
