"""Reference SQL (DuckDB) for the embedding queries. For tests only, as it compares all pairs."""

from __future__ import annotations

from reelmood.plans import sql_fragments as sql

_WITH_NORMS = """
SELECT term, vector::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm FROM word_vectors
"""
_UNIT_VECTORS = f"""
SELECT term, list_transform(v, lambda x: x / norm) AS unit FROM ({_WITH_NORMS}) WHERE norm > 0
"""


def _sum_unit_vectors(mentions: str) -> str:
    return f"""
    SELECT probe_id, list(x ORDER BY i) AS direction, sqrt(sum(x * x)) AS length FROM (
        SELECT probe_id, i, sum(sign * x) AS x FROM (
            SELECT probe_id, sign, generate_subscripts(unit, 1) AS i, unnest(unit) AS x
            FROM {mentions} JOIN known USING (term))
        GROUP BY probe_id, i)
    GROUP BY probe_id"""


STORE_UNIT_VECTORS = f"""
SELECT term, norm, list_transform(v, lambda x: if(norm > 0, x / norm, x))::FLOAT[] AS vector
FROM ({_WITH_NORMS})
"""

NEAREST_WORDS = sql.build_query(
    """
    SELECT term, generate_subscripts(best, 1)::INT AS rank, unnest(best).neighbor AS neighbor,
           unnest(best).cosine AS cosine
    FROM (
        SELECT term, min({'far': -round(cosine, 9), 'neighbor': neighbor, 'cosine': cosine}, 5)
               AS best
        FROM (SELECT a.term, b.term AS neighbor, list_dot_product(a.unit, b.unit) AS cosine
              FROM known a JOIN known b ON a.term <> b.term)
        GROUP BY term)
    """,
    known=_UNIT_VECTORS,
)

PROBE_SIMILAR_WORDS = sql.build_query(
    """SELECT probe_id, coalesce(rank, 0)::INT AS rank, term, cosine
       FROM asked LEFT JOIN answers USING (probe_id)""",
    known=_UNIT_VECTORS,
    asked="SELECT * FROM word_probes WHERE kind IN ('similar', 'analogy')",
    mentions="""SELECT probe_id, 1 AS sign, unnest(words) AS term FROM asked
        UNION ALL SELECT probe_id, -1, unnest(minus_words) FROM asked""",
    queries=f"""
        SELECT * FROM ({_sum_unit_vectors("mentions")}) JOIN asked USING (probe_id)
        WHERE length >= 1e-9
          AND probe_id NOT IN (SELECT probe_id FROM mentions ANTI JOIN known USING (term))""",
    answers="""
        SELECT probe_id, term, cosine, row_number() OVER (
            PARTITION BY probe_id ORDER BY round(cosine, 9) DESC, term) AS rank
        FROM (SELECT probe_id, kind, term, list_dot_product(direction, unit) / length AS cosine
              FROM queries JOIN known ON NOT list_contains(list_concat(words, minus_words), term))
        QUALIFY rank <= if(kind = 'similar', 5, 3)""",
)

PROBE_ODD_ONE_OUT = sql.build_query(
    """SELECT probe_id, coalesce(n_known, 0)::INT AS n_known, term, cosine
       FROM asked LEFT JOIN sizes USING (probe_id) LEFT JOIN answers USING (probe_id)""",
    known=_UNIT_VECTORS,
    asked="SELECT * FROM word_probes WHERE kind = 'odd_one_out'",
    mentions="SELECT probe_id, 1 AS sign, unnest(words) AS term FROM asked",
    sizes="SELECT probe_id, count(*) AS n_known FROM mentions JOIN known USING (term) GROUP BY ALL",
    answers=f"""
        SELECT probe_id, min(term) AS term, arg_min(cosine, term) AS cosine FROM (
            SELECT probe_id, term, list_dot_product(direction, unit) / length AS cosine
            FROM mentions JOIN known USING (term) JOIN sizes USING (probe_id)
            JOIN ({_sum_unit_vectors("mentions")}) USING (probe_id) WHERE length / n_known >= 1e-9
            QUALIFY cosine <= min(cosine) OVER (PARTITION BY probe_id) + 1e-9)
        GROUP BY probe_id""",
)
