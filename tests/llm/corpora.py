"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

Corpus = list[tuple[int | None, str | None]]

# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = [
    "document",
    "block",
    "rank",
    "version",
    "position",
    "line",
    "kept",
    "score",
    "_salt",
]
SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sé",
    "ñor",
    "ßa",
    "vi",
    "do",
    "pe",
    "zun",
    "語",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, corpus: Corpus) -> DataFrame:
    rows = [(*row, *CONFLICTING_COLUMNS) for row in corpus]
    extra_fields = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra_fields}")


def get_longest_text_by_id(corpus: Corpus) -> dict[int, str]:
    """Return the longest text for each non-null id, ordered by id."""
    rows_with_id = [
        (doc_id, text or "") for doc_id, text in corpus if doc_id is not None
    ]
    return dict(sorted(rows_with_id, key=lambda row: (row[0], len(row[1].encode()))))


def make_edge_case_rows() -> Corpus:
    """Return edge cases: nulls, blanks, a long text, a long word, and duplicate rows and ids."""
    return [
        (-7, generate_text(900, 60)),
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (904, generate_text(904, 30_000)),
        (905, "x" * 5_000 + " \x00 no break 🙂"),
        (906, generate_text(906, 50)),
        (906, generate_text(906, 50)),
        (907, generate_text(907, 20)),
        (907, generate_text(908, 70)),
        (None, generate_text(909, 50)),
        (2**62, generate_text(900, 60)),
    ]


def make_duplicate_rows() -> Corpus:
    """Return exact and near duplicates, shared and overlapping passages, and repetitive texts."""
    original = generate_text(1, 300)
    passage = generate_text(2, 60)
    left = generate_text(3, 20)
    middle = generate_text(4, 20)
    right = generate_text(5, 20)
    return [
        *((doc_id, original) for doc_id in range(30)),
        *((30 + n, replace_random_words(original, n, 4)) for n in range(6)),
        *(
            (
                40 + n,
                f"{generate_text(40 + n, n * 3)}\n{passage}  {generate_text(80 + n, 40 - n)}",
            )
            for n in range(40)
        ),
        (100, f"{left} {middle}"),
        (101, f"{middle} {right}"),
        (102, f"{left} {middle} {right}"),
        (103, f"{generate_text(6, 45)} {generate_text(7, 10)} {generate_text(6, 45)}"),
        (104, "la " * 400),
        (105, "ab" * 300),
        (106, original.replace(" ", "\t \n")),
        (107, f"{'ho ' * 36}{generate_text(8, 40)} {'hi ha ' * 21}"),
        (108, f"{'q' * 101} {generate_text(9, 40)} {'yz' * 55}"),
        *((110 + n, generate_text(110 + n, 20 + 5 * n)) for n in range(20)),
    ]
