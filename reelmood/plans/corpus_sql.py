"""Reference SQL (DuckDB) for the corpus statistics."""

from __future__ import annotations

from reelmood.plans import sql_fragments as sql

_ALL_REVIEWS = sql.reviews("labeled", "test", "unlabeled")


def _build_sentence_ctes(*splits: str) -> dict[str, str]:
    # DuckDB regexes lack lookbehind, so mark sentence boundaries with a Unicode noncharacter first.
    trimmed = f"regexp_replace(review, '^[{sql.SPACE}]+|[{sql.SPACE}]+$', '', 'g')"
    marked = (
        rf"regexp_replace({trimmed}, '([.!?])[{sql.SPACE}]+', '\1' || chr(64976), 'g')"
    )
    return {
        "docs": sql.reviews(*splits),
        "sentences": f"""
            SELECT row_number() OVER () AS k, * FROM (
                SELECT split, id, generate_subscripts(pieces, 1)::INT AS sentence_no,
                       unnest(pieces) AS review
                FROM (SELECT split, id, string_split({marked}, chr(64976)) AS pieces FROM docs))
            WHERE review <> ''""",
        "sentence_words": sql.letter_words("sentences"),
    }


CORPUS_PROFILE = sql.build_query(
    """
    SELECT split, count(k) AS n_rows, count(DISTINCT id) AS n_ids,
           count(*) FILTER (was_null) AS n_null_reviews,
           count(*) FILTER (sentiment = 1) AS n_positive,
           count(*) FILTER (sentiment = 0) AS n_negative,
           (SELECT count(*) FROM sentences WHERE sentences.split = splits.split) AS n_sentences,
           (SELECT count(*) FROM sentences JOIN sentence_words USING (k)
            WHERE sentences.split = splits.split) AS n_words
    FROM (VALUES ('labeled'), ('test'), ('unlabeled')) splits(split) LEFT JOIN docs USING (split)
    GROUP BY split
    """,
    **_build_sentence_ctes("labeled", "test", "unlabeled"),
)

SENTENCE_CORPUS = sql.build_query(
    f"""SELECT split, id, sentence_no, {sql.collect_words("sentence_words", "sentences")} AS words
        FROM sentences""",
    **_build_sentence_ctes("labeled", "unlabeled"),
)

CONTEXT_PAIRS = sql.build_query(
    """
    SELECT a.word AS term, b.word AS context_term, count(*) AS pair_count
    FROM frequent a JOIN frequent b USING (k)
    WHERE abs(a.pos - b.pos) BETWEEN 1 AND 10 GROUP BY a.word, b.word
    """,
    **_build_sentence_ctes("labeled", "unlabeled"),
    frequent="""
        SELECT k, word, row_number() OVER (PARTITION BY k ORDER BY pos) AS pos FROM sentence_words
        WHERE word IN (SELECT word FROM sentence_words GROUP BY word HAVING count(*) >= 40)""",
)

LEMMA_MAP = sql.build_query(
    f"""SELECT word, lemma, count(*) AS occurrences
        FROM words JOIN ({sql.lookup_lemmas("FROM words")}) USING (word) GROUP BY word, lemma""",
    docs=_ALL_REVIEWS,
    words=sql.letter_words(),
)

NGRAM_COUNTS = sql.build_query(
    """
    SELECT term, len(string_split(term, ' '))::INT AS n, sum(tf)::BIGINT AS occurrences,
           count(*) AS df
    FROM counts GROUP BY term HAVING count(*) >= 3
    """,
    docs=_ALL_REVIEWS,
    counts=sql.term_counts(sql.PHRASE_WORDS, 3),
)

_TOKEN_PATTERN = r"[A-Za-z]+(?:\.[A-Za-z]+)*"

_ABBREVIATION_CTES = {
    "docs": sql.reviews("labeled", "unlabeled"),
    "periods": rf"""
        SELECT rtrim(word, '.') AS token, length(replace(token, '.', '')) AS letters,
               count(*) FILTER (word = rtrim(word, '.') || '.') AS a, count(*) - a AS b
        FROM ({sql.matches("review", rf"{_TOKEN_PATTERN}\.*")}) GROUP BY token""",
    "abbreviations": """
        SELECT token, a AS dotted, b AS other,
               2 * (a * ln(0.99 / nullif(p, 0)) + b * ln(0.01 / nullif(1 - p, 0)))
               * (length(token) - letters + 1) * exp(-letters - b * ln(letters)) AS score
        FROM (SELECT *, sum(a) OVER () / sum(a + b) OVER () AS p FROM periods)
        WHERE a > 0 AND score >= 0.3""",
}

ABBREVIATIONS = sql.build_query("FROM abbreviations", **_ABBREVIATION_CTES)

SPLIT_SENTENCES_LEARNED = sql.build_query(
    f"""SELECT split, id, sentence_no, review AS sentence,
               {sql.collect_words("sentence_words", "sentences")} AS words FROM sentences""",
    **_ABBREVIATION_CTES,
    pieces=rf"""
        SELECT k, split, id, generate_subscripts(found, 1) AS pos, unnest(found) AS piece FROM (
            SELECT *, string_split(regexp_replace(
                review, '([.!?][{sql.SPACE}]+)', '\1' || chr(64976), 'g'), chr(64976)) AS found
            FROM docs)""",
    numbered=rf"""
        SELECT *, 1 + count(*) FILTER (token IS NULL) OVER (
            PARTITION BY k ORDER BY pos ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)::INT
            AS sentence_no
        FROM pieces LEFT JOIN abbreviations
            ON token = lower(regexp_extract(piece, '({_TOKEN_PATTERN})\.[{sql.SPACE}]+$', 1))""",
    sentences=f"""
        SELECT row_number() OVER () AS k, * FROM (
            SELECT split, id, sentence_no, regexp_replace(string_agg(piece, '' ORDER BY pos),
                   '^[{sql.SPACE}]+|[{sql.SPACE}]+$', '', 'g') AS review
            FROM numbered GROUP BY k, split, id, sentence_no)
        WHERE review <> ''""",
    sentence_words=sql.letter_words("sentences"),
)

ENCODE_CORPUS_VOCABULARY = sql.build_query(
    """
    SELECT split, id, len(ids)::INT AS n_words, len([n FOR n IN ids IF n = 1])::INT AS n_unknown,
           list_resize(ids, 256, 0) AS input_ids,
           [(n > 0)::INT FOR n IN input_ids] AS attention_mask
    FROM (SELECT split, id, coalesce((
              SELECT list(coalesce(word_id, 1) ORDER BY pos)
              FROM words LEFT JOIN vocabulary USING (word) WHERE words.k = docs.k), []) AS ids
          FROM docs WHERE split <> 'unlabeled')
    """,
    docs=_ALL_REVIEWS,
    words=sql.UNICODE_WORDS,
    vocabulary="""
        SELECT word, 1 + row_number() OVER (ORDER BY count(*) DESC, word) AS word_id
        FROM words JOIN docs USING (k) WHERE split <> 'test' GROUP BY word""",
)

INDUCE_LEMMA_MAP = sql.build_query(
    f"""
    SELECT word, df, own.lemma, given.lemma AS dictionary_lemma,
           avg((own.lemma = given.lemma)::INT) OVER () AS agreement
    FROM counts JOIN ({sql.lookup_lemmas("FROM counts", "induced")}) own USING (word)
                JOIN ({sql.lookup_lemmas("FROM counts")}) given USING (word)
    """,
    docs=_ALL_REVIEWS,
    counts=f"SELECT word, count(DISTINCT k) AS df FROM ({sql.letter_words()}) GROUP BY word",
    induced="""SELECT word AS noun, NULL::VARCHAR AS irregular_plural FROM counts
               WHERE df >= 5 AND length(word) >= 3""",
)

_WORDS_BY_PROFILE = {
    "letters": sql.LETTER_WORDS,
    "negation": sql.NEGATION_WORDS,
    "marks": sql.MARK_WORDS,
    "full": sql.full_words(),
    "lemma": sql.LEMMA_WORDS,
}

EMBEDDING_COVERAGE = sql.build_query(
    f"""
    SELECT profile, split, coalesce(sum(n), 0)::BIGINT AS n_tokens,
           coalesce(sum(n) FILTER (NOT known), 0)::BIGINT AS n_unknown,
           count(*) FILTER (NOT known) AS n_unknown_terms,
           (SELECT count(*) FROM docs WHERE docs.split = wanted.split)
           - (SELECT count(DISTINCT k) FROM tokens t
              WHERE t.known AND t.profile = wanted.profile AND t.split = wanted.split)
           AS n_uncovered_reviews,
           coalesce(list(word ORDER BY n DESC, word) FILTER (NOT known), [])[:20] AS top_unknown,
           coalesce(list(n ORDER BY n DESC, word) FILTER (NOT known), [])[:20] AS top_counts
    FROM (SELECT profile, unnest(['labeled', 'test']) AS split
          FROM unnest({list(_WORDS_BY_PROFILE)}) profiles(profile)) wanted
    LEFT JOIN counts USING (profile, split) GROUP BY profile, split
    """,
    docs=sql.reviews("labeled", "test"),
    tokens=" UNION ALL ".join(
        f"""SELECT '{profile}' AS profile, split, k, word,
                   word IN (SELECT term FROM word_vectors) AS known
            FROM ({words_query}) JOIN docs USING (k)"""
        for profile, words_query in _WORDS_BY_PROFILE.items()
    ),
    counts="SELECT profile, split, word, known, count(*) AS n FROM tokens GROUP BY ALL",
)

WORD_ASSOCIATIONS = sql.build_query(
    """
    SELECT term, occurrences, count(lift) AS n_contexts,
           coalesce(sum(ln(lift)), 0) AS association_sum
    FROM vocabulary LEFT JOIN (FROM lifts WHERE lift > 1) USING (term) GROUP BY term, occurrences
    """,
    vocabulary=f"""
        SELECT term, count(*) AS occurrences
        FROM (SELECT unnest(words) AS term FROM ({SENTENCE_CORPUS}))
        GROUP BY term HAVING count(*) >= 40""",
    lifts=f"""
        SELECT term, pair_count * sum(pair_count) OVER ()
               / (sum(pair_count) OVER (PARTITION BY term)
                  * sum(pair_count) OVER (PARTITION BY context_term)) AS lift
        FROM ({CONTEXT_PAIRS})""",
)
