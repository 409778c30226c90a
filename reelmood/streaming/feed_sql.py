"""Reference SQL (DuckDB) for the final output tables of the review feed's streaming jobs."""

from __future__ import annotations

from reelmood.plans import sql_fragments as sql

STREAM_SCORE_REVIEWS = sql.build_query(
    """
    SELECT id, film_id, posted_at AT TIME ZONE 'UTC' AS posted_at, probability,
           (probability > 0.5)::INT AS sentiment
    FROM scored WHERE split = 'feed'
    """,
    docs=sql.reviews("labeled", feed=sql.LATEST_REVIEWS),
    **sql.BAYES_CTES,
)

STREAM_FILM_DAILY_SENTIMENT = sql.build_query(
    """
    SELECT film_id, (posted_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_postings,
           count(*) FILTER (probability > 0.5) AS n_positive, avg(probability) AS mean_probability
    FROM scored WHERE film_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL
    """,
    docs=sql.reviews("labeled", feed="SELECT DISTINCT * FROM unlabeled_reviews"),
    **sql.BAYES_CTES,
)

STREAM_TERM_STATISTICS = sql.build_query(
    """
    SELECT term, sum(tf)::BIGINT AS occurrences, count(*) AS df,
           ln((1 + (SELECT count(*) FROM docs)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term
    """,
    docs=sql.reviews("unlabeled"),
    counts=sql.term_counts(sql.RAW_WORDS, 1),
)
