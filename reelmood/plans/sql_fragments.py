"""DuckDB SQL fragments used to build the jobs' reference queries.

Each query defines a job's expected output, and tests compare the two. The queries share no code or
constants with the jobs. Document relations have a unique key ``k``; token relations have the
columns ``k, pos, word``.
"""

from __future__ import annotations

SPACE = r"\t\n\v\f\r\x{85}\p{Z}"
IS_TRAINING = "split = 'labeled' AND sentiment IN (0, 1)"

LATEST_REVIEWS = """
SELECT * FROM unlabeled_reviews
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY posted_at DESC NULLS LAST, received_at DESC, review DESC NULLS LAST,
             film_id DESC NULLS LAST) = 1
"""


def build_query(final: str, **ctes: str) -> str:
    """Prefix the ``final`` query with the named, materialised common table expressions."""
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\n{final}"


def reviews(*splits: str, **subqueries: str) -> str:
    """Union the review tables and subqueries, adding key ``k`` and filling null ``review`` text."""
    sources = {split: f"{split}_reviews" for split in splits}
    sources |= {split: f"({sql})" for split, sql in subqueries.items()}
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT '{split}' AS split, * FROM {source}"
        for split, source in sources.items()
    )
    return f"""SELECT row_number() OVER () AS k, review IS NULL AS was_null,
        * REPLACE (coalesce(review, '') AS review) FROM ({union_sql})"""


def replace_each(text: str, *replacements: str) -> str:
    for old, new in zip(replacements[::2], replacements[1::2]):
        text = f"replace({text}, $${old}$$, $${new}$$)"
    return text


def strip_html(text: str = "review") -> str:
    script_style_pattern = (
        r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>"
    )
    for pattern in ("(?s)<!--.*?-->", script_style_pattern, "<[A-Za-z/!][^>]*>"):
        text = f"regexp_replace({text}, '{pattern}', '', 'g')"
    text = replace_each(
        text, "&lt;", "<", "&gt;", ">", "&quot;", '"', "&nbsp;", "\xa0", "&#39;", "'"
    )
    return replace_each(
        text, "&copy;", "©", "&middot;", "·", "&eacute;", "é", "&amp;", "&"
    )


def strip_links(text: str) -> str:
    return f"regexp_replace({text}, '(http|www)[^{SPACE}]+', '', 'g')"


def phrase_text(punctuation: str) -> str:
    text = replace_each(strip_links(strip_html()), "n't", " not")
    return f"lower(regexp_replace({text}, $$[^a-zA-Z{SPACE}{punctuation}]$$, ' ', 'g'))"


def matches(text: str, pattern: str, table: str = "docs") -> str:
    """Build a query that extracts the lower-cased regex matches as a token relation."""
    return f"""SELECT k, generate_subscripts(found, 1) AS pos, lower(unnest(found)) AS word
        FROM (SELECT k, regexp_extract_all({text}, '{pattern}') AS found FROM {table})"""


def remove_stop_words(tokens_sql: str, list_name: str, allowlist: str = "") -> str:
    return f"""SELECT * FROM ({tokens_sql})
        WHERE list_contains(string_split('{allowlist}', ' '), word)
           OR word NOT IN (SELECT word FROM stop_words WHERE list_name = '{list_name}')"""


def lookup_lemmas(tokens_sql: str, lexicon: str = "noun_lexicon") -> str:
    """Build a query returning ``word, lemma`` for each distinct token."""
    return f"""
    WITH distinct_words AS (SELECT DISTINCT word FROM ({tokens_sql})),
    endings(plural, singular) AS (VALUES
        ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'),
        ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')),
    candidates AS (
        SELECT word, word AS candidate FROM distinct_words
        UNION ALL
        SELECT word, noun FROM distinct_words JOIN {lexicon} ON word = irregular_plural
        UNION ALL
        SELECT word, left(word, length(word) - length(plural)) || singular
        FROM distinct_words JOIN endings ON ends_with(word, plural)
        WHERE NOT EXISTS (SELECT 1 FROM {lexicon} WHERE irregular_plural = word))
    SELECT word, coalesce(first(noun ORDER BY length(noun) NULLS LAST, noun), word) AS lemma
    FROM candidates LEFT JOIN {lexicon} ON candidate = noun GROUP BY word"""


def lemmatise(tokens_sql: str) -> str:
    return f"SELECT k, pos, lemma AS word FROM ({tokens_sql}) JOIN ({lookup_lemmas(tokens_sql)}) USING (word)"


def collapse_repeats(tokens_sql: str) -> str:
    is_excess_repeat = "i > 2 AND word[i - 1] = letter AND word[i - 2] = letter"
    letters = f"list_filter(string_split(word, ''), lambda letter, i: NOT ({is_excess_repeat}))"
    return f"SELECT k, pos, array_to_string({letters}, '') AS word FROM ({tokens_sql})"


def letter_words(table: str = "docs") -> str:
    return matches(strip_html(), "[A-Za-z]+", table)


def full_words(remove_links: bool = True) -> str:
    text = replace_each(
        strip_html(), "!", " exclamation ", "?", " question ", "...", " ellipsis "
    )
    text = replace_each(text, "can't", "cannot", "won't", "will not", "n't", " not")
    tokens_sql = lemmatise(
        matches(strip_links(text) if remove_links else text, "[A-Za-z0-9]+")
    )
    negations = "not no never nor nothing none hardly scarcely barely"
    normalised_sql = collapse_repeats(remove_stop_words(tokens_sql, "basic", negations))
    return f"SELECT * FROM ({normalised_sql}) WHERE length(word) >= 3"


UNICODE_WORDS = matches("lower(review)", r"[\p{L}\p{N}_]{2,}")
RAW_WORDS = remove_stop_words(UNICODE_WORDS, "broad")
BOW_WORDS = remove_stop_words(
    matches(replace_each("review", "<br />", " "), "[A-Za-z]+"), "basic"
)
LETTER_WORDS = remove_stop_words(letter_words(), "basic")
NEGATION_WORDS = remove_stop_words(
    matches(phrase_text("!?."), "[a-z]+"), "basic", "not no never"
)
PHRASE_WORDS = remove_stop_words(
    matches(phrase_text("!?."), "[a-z]{2,}"), "basic", "not no never very so too"
)
_NAMED_MARKS = replace_each(
    strip_html(), "!", " exclamationmark ", "?", " questionmark "
)
MARK_WORDS = collapse_repeats(
    remove_stop_words(
        matches(_NAMED_MARKS, "[A-Za-z0-9]+"), "basic", "not no never nor nothing none"
    )
)
LEMMA_WORDS = remove_stop_words(
    lemmatise(matches(phrase_text("!?-"), f"[^{SPACE}]+")),
    "basic",
    "not no never very so too good bad great terrible",
)


def collect_words(tokens_table: str, docs_table: str = "docs") -> str:
    """Build a correlated subquery that lists the tokens of each ``docs_table`` row in order."""
    return f"coalesce((SELECT list(word ORDER BY pos) FROM {tokens_table} w WHERE w.k = {docs_table}.k), [])"


def term_counts(tokens_sql: str, max_ngram: int) -> str:
    """Build a query returning ``k, term, tf`` for n-grams of up to ``max_ngram`` tokens."""
    ngrams = ", ".join(
        " || ' ' || ".join(
            f"lead(word, {offset}) OVER in_order" for offset in range(length)
        )
        for length in range(1, max_ngram + 1)
    )
    return f"""SELECT k, term, count(*) AS tf FROM (
        SELECT k, unnest(phrases) AS term FROM (
            SELECT k, [{ngrams}] AS phrases FROM ({tokens_sql})
            WINDOW in_order AS (PARTITION BY k ORDER BY pos)))
        WHERE term IS NOT NULL GROUP BY k, term"""


def build_tfidf_ctes(
    tokens_sql: str,
    max_ngram: int,
    max_terms: int,
    min_df: int = 1,
    max_df_share: str = "1.0",
    tf_expr: str = "tf",
) -> dict[str, str]:
    """Build the ``counts``, ``vocabulary`` and ``weights`` CTEs, which depend on ``docs``."""
    num_docs = f"(SELECT count(*) FROM docs WHERE {IS_TRAINING})"
    return {
        "counts": term_counts(tokens_sql, max_ngram),
        "vocabulary": f"""
            SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index,
                   occurrences, df, ln((1 + {num_docs}) / (1 + df)) + 1 AS idf
            FROM (SELECT term, sum(tf)::BIGINT AS occurrences, count(*) AS df
                  FROM counts JOIN docs USING (k) WHERE {IS_TRAINING} GROUP BY term
                  HAVING count(*) BETWEEN {min_df} AND {max_df_share} * {num_docs}
                  ORDER BY occurrences DESC, term LIMIT {max_terms})""",
        "weights": f"""
            SELECT k, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY k)) AS weight
            FROM (SELECT k, term, ({tf_expr}) * idf AS raw
                  FROM counts JOIN vocabulary USING (term))""",
    }


PHRASE_TFIDF_CTES = build_tfidf_ctes(PHRASE_WORDS, 3, 20_000, 3, "0.7")

# Adds the ``scored`` CTE: every row of ``docs`` with its naive Bayes ``probability``.
BAYES_CTES = PHRASE_TFIDF_CTES | {
    "class_weights": f"""
        SELECT term, 0.1 + sum(weight * (1 - sentiment)) AS negative,
               0.1 + sum(weight * sentiment) AS positive
        FROM weights JOIN docs USING (k) WHERE {IS_TRAINING} GROUP BY term""",
    "evidence": """
        SELECT k, sum(weight * log_ratio) AS log_odds FROM weights JOIN (
            SELECT term, ln(positive / sum(positive) OVER ()) - ln(negative / sum(negative) OVER ())
                   AS log_ratio FROM class_weights) USING (term) GROUP BY k""",
    "scored": f"""
        SELECT docs.*, 1 / (1 + exp(-coalesce(log_odds, 0) - (
            SELECT ln(sum(sentiment) / sum(1 - sentiment)) FROM docs WHERE {IS_TRAINING})))
            AS probability
        FROM docs LEFT JOIN evidence USING (k)""",
}


def mean_vectors(tokens_sql: str, weight_expr: str = "1") -> str:
    """Build a query returning the mean embedding of each ``docs`` row as ``k, n_known, vector``.

    ``weight_expr`` may reference the ``word`` column.
    """
    return f"""
    WITH known AS (
        SELECT k, word, count(*) AS n, count(*) * ({weight_expr})::DOUBLE AS weight FROM ({tokens_sql})
        WHERE word IN (SELECT term FROM word_vectors) GROUP BY k, word),
    components AS (
        SELECT term AS word, generate_subscripts(vector, 1) AS i, unnest(vector)::DOUBLE AS x
        FROM word_vectors),
    means AS (
        SELECT k, i, sum(n) AS n_known, sum(weight * x) / sum(n) AS x
        FROM known JOIN components USING (word) GROUP BY k, i)
    SELECT k, coalesce(n_known, 0)::INT AS n_known, coalesce(vector, (
        SELECT list_transform(vector, lambda x: 0::DOUBLE) FROM word_vectors LIMIT 1)) AS vector
    FROM docs LEFT JOIN (
        SELECT k, max(n_known) AS n_known, list(x ORDER BY i) AS vector FROM means GROUP BY k
    ) USING (k)"""
