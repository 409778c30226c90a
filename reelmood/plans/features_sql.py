"""Reference SQL (DuckDB) for the feature tables."""

from __future__ import annotations

from reelmood.plans import sql_fragments as sql

_DOCS = sql.reviews("labeled", "test")
_WEIGHTS = "SELECT split, id, term, weight FROM weights JOIN docs USING (k)"
_VECTORS = "SELECT split, id, n_known, vector FROM vectors JOIN docs USING (k)"
_RAW_TFIDF_CTES = sql.build_tfidf_ctes(sql.RAW_WORDS, 2, 10_000, 5)
_IDF = "coalesce((SELECT idf FROM vocabulary WHERE term = word), 1)"

_STANDARDISATION_CTES = {
    "cells": f"""SELECT k, generate_subscripts(vector, 1) AS i, unnest(vector) AS x
        FROM ({sql.mean_vectors(sql.LETTER_WORDS)})""",
    "scaling": f"""
        SELECT i, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
        FROM cells JOIN docs USING (k) WHERE {sql.IS_TRAINING} GROUP BY i""",
    "vectors": """SELECT k, list((x - mean) / deviation ORDER BY i) AS vector
        FROM cells JOIN scaling USING (i) GROUP BY k""",
}


def _lexicon_weight(negations: str, negation_factor: float) -> str:
    return f"""{_IDF} * CASE
        WHEN word IN ('excellent', 'amazing', 'fantastic', 'wonderful',
                      'terrible', 'awful', 'horrible', 'disgusting') THEN 2
        WHEN word IN ('good', 'great', 'bad', 'poor') THEN 1.5
        WHEN word IN ({negations}) THEN {negation_factor} ELSE 1 END"""


BAG_OF_WORDS = sql.build_query(
    """SELECT split, id, term, term_index, tf AS occurrences
       FROM counts JOIN vocabulary USING (term) JOIN docs USING (k)""",
    docs=_DOCS,
    **sql.build_tfidf_ctes(
        f"SELECT * FROM ({sql.BOW_WORDS}) WHERE length(word) >= 2", 1, 5_000
    ),
)

TFIDF_VOCABULARY = sql.build_query(
    "SELECT * FROM vocabulary", docs=_DOCS, **_RAW_TFIDF_CTES
)
TFIDF_WEIGHTS = sql.build_query(_WEIGHTS, docs=_DOCS, **_RAW_TFIDF_CTES)
TFIDF_PHRASE_WEIGHTS = sql.build_query(_WEIGHTS, docs=_DOCS, **sql.PHRASE_TFIDF_CTES)
TFIDF_SUBLINEAR_WEIGHTS = sql.build_query(
    _WEIGHTS,
    docs=_DOCS,
    **sql.build_tfidf_ctes(
        sql.remove_stop_words(sql.full_words(), "broad"),
        3,
        25_000,
        2,
        "0.7",
        "1 + ln(tf)",
    ),
)

REVIEW_VECTOR_MEAN = sql.build_query(
    _VECTORS, docs=_DOCS, vectors=sql.mean_vectors(sql.LETTER_WORDS)
)

REVIEW_VECTOR_IDF = sql.build_query(
    _VECTORS,
    docs=_DOCS,
    **sql.build_tfidf_ctes(sql.RAW_WORDS, 1, 10_000),
    vectors=sql.mean_vectors(sql.MARK_WORDS, _IDF),
)

REVIEW_VECTOR_LEXICON = sql.build_query(
    """SELECT split, id, a.vector AS vector_a, b.vector AS vector_b
       FROM docs JOIN a USING (k) JOIN b USING (k)""",
    docs=_DOCS,
    **sql.build_tfidf_ctes(sql.RAW_WORDS, 2, 15_000),
    a=sql.mean_vectors(
        sql.full_words(remove_links=False), _lexicon_weight("'not', 'no', 'never'", 1.5)
    ),
    b=sql.mean_vectors(
        sql.full_words(), _lexicon_weight("'not', 'no', 'never', 'nor'", 1.8)
    ),
)

FEATURE_CACHE = sql.build_query(
    "SELECT split, id, vector FROM vectors JOIN docs USING (k)",
    docs=_DOCS,
    vectors=sql.mean_vectors(sql.NEGATION_WORDS),
)

STANDARDIZE_VECTORS = sql.build_query(
    "SELECT split, id, vector FROM vectors JOIN docs USING (k)",
    docs=_DOCS,
    **_STANDARDISATION_CTES,
)

FUSE_FEATURES = sql.build_query(
    """
    SELECT split, id, (m + len(vector))::INT AS n_features,
           list_concat(term_positions, range(m, m + len(vector)))::INT[] AS positions,
           list_concat(term_weights, vector) AS weights
    FROM (SELECT *, (SELECT count(*) FROM vocabulary) AS m FROM docs)
    JOIN vectors USING (k)
    LEFT JOIN (
        SELECT k, list(term_index ORDER BY term_index) AS term_positions,
               list(weight ORDER BY term_index) AS term_weights
        FROM weights JOIN vocabulary USING (term) GROUP BY k) USING (k)
    """,
    docs=_DOCS,
    **sql.build_tfidf_ctes(sql.RAW_WORDS, 2, 15_000, 3, "0.8"),
    **_STANDARDISATION_CTES,
)
