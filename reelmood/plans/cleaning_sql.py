"""Reference SQL (DuckDB) for the cleaning jobs."""

from __future__ import annotations

from reelmood.plans import sql_fragments as sql

_DOCS = sql.reviews("labeled", "test")


def _build_token_lists_query(**words: str) -> str:
    columns = ", ".join(
        f"{sql.collect_words(f'all_{name}')} AS {name}" for name in words
    )
    ctes = {f"all_{name}": words_query for name, words_query in words.items()}
    return sql.build_query(f"SELECT split, id, {columns} FROM docs", docs=_DOCS, **ctes)


STRIP_HTML = sql.build_query(
    f"SELECT split, id, {sql.strip_html()} AS text FROM docs", docs=_DOCS
)

CLEAN_PHRASE = sql.build_query(
    f"""SELECT split, id, {sql.phrase_text("!?.")} AS dot_text,
        {sql.phrase_text("!?-")} AS dash_text FROM docs""",
    docs=_DOCS,
)

CLEAN_BOW = f"""
SELECT split, id, coalesce(array_to_string(tokens, ' '), '') AS text
FROM ({_build_token_lists_query(tokens=sql.BOW_WORDS)})
"""

TOKENIZE_WORDS = _build_token_lists_query(tokens=sql.UNICODE_WORDS)
CLEAN_LETTERS = _build_token_lists_query(
    words=sql.letter_words(), tokens=sql.LETTER_WORDS
)
CLEAN_NEGATION = _build_token_lists_query(tokens=sql.NEGATION_WORDS)
CLEAN_MARKS = _build_token_lists_query(tokens=sql.MARK_WORDS)
CLEAN_LEMMA = _build_token_lists_query(tokens=sql.LEMMA_WORDS)
CLEAN_FULL = _build_token_lists_query(
    tokens=sql.full_words(), tokens_links_kept=sql.full_words(remove_links=False)
)
