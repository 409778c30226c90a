"""Small input tables for tests. All reviews, URLs and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
NUMBER = pa.int64()
TIME = pa.timestamp("us", "UTC")
TABLE_SCHEMAS = {
    "labeled_reviews": {"id": TEXT, "sentiment": pa.int32(), "review": TEXT},
    "test_reviews": {"id": TEXT, "review": TEXT},
    "unlabeled_reviews": {
        "id": TEXT,
        "review": TEXT,
        "film_id": NUMBER,
        "posted_at": TIME,
        "received_at": TIME,
    },
    "review_lines": {"file_name": TEXT, "line_no": NUMBER, "line": TEXT},
    "word_vectors": {"term": TEXT, "vector": pa.list_(pa.float32())},
    "word_probes": {
        "probe_id": NUMBER,
        "kind": TEXT,
        "words": pa.list_(TEXT),
        "minus_words": pa.list_(TEXT),
    },
    "stop_words": {"word": TEXT, "list_name": TEXT},
    "noun_lexicon": {"noun": TEXT, "irregular_plural": TEXT},
    "word_pieces": {"piece": TEXT, "piece_id": NUMBER},
    "documents": {"doc_id": NUMBER, "text": TEXT},
    "labels": {"doc_id": NUMBER, "quality": pa.int32()},
}

POSITIVE_WORDS = "good great wonderful excellent happy charming".split()
NEGATIVE_WORDS = "bad poor terrible awful sad clumsy".split()
NOUNS = "film films story stories hero heroes wives boxes plot king queen man woman dog".split()
BASIC_STOPWORDS = (
    "a and don don't i is it no nor not s so t the this too very was".split()
)
BROAD_STOPWORDS = "a and is it never no not so the this very was".split()
EMBEDDING_DIM = 12

EDGE_CASE_REVIEWS = [
    None,
    "",
    " \u00a0\u0085 ",
    "<br /><BR />",
    "the and a",
    "good<br />bad <hr> a < b <3 <i>x",
    "<!-- a > b --><SCRIPT>x('<b>')</script><style a>p{}</STYLE>kept <!-- open <a open",
    "<b>tags</b> < before <!-- a comment --> and <<!-- -->i>between",
    "x &amp;lt; y &zork; caf&eacute;&nbsp;&#39;&quot;",
    "I can't, won't and don't. DON'T, don’t!",
    "Great!! Why? Well.... so-so\u2003great! -",
    "see http://a.example/c?d=1\u00a0now www awwwful",
    "sooooo goood 1000 \u212aelvin",
    "Café nai\u0308ve кино 映画 ﬁlm ２² _a 😍",
    'She said \\"no\\". Dr. Who?  One.\u0085Two!\n',
    "children men wives heroes has doses ashes " * 300,
]


def generate_review(sentiment: int, rng: random.Random) -> str:
    """Generate a short review whose adjectives mostly match the given sentiment."""

    def generate_sentence() -> str:
        sentiment_words = (
            POSITIVE_WORDS if (rng.random() < 0.9) == sentiment else NEGATIVE_WORDS
        )
        adjectives = " and ".join(rng.sample(sentiment_words, 2))
        return f"The {rng.choice(NOUNS)} was {rng.choice(['', 'very '])}{adjectives} to me."

    return '"' + " ".join(generate_sentence() for _ in range(rng.randint(3, 6))) + '"'


def get_true_sentiment(review_id: str) -> int | None:
    """Return the ground-truth label of a generated review, or None for edge-case reviews."""
    return (
        None if "odd" in review_id else int(review_id.strip('"').partition("_")[0]) % 2
    )


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name])), path)


def write_tables(data_dir: Path, **replacements: list[tuple]) -> str:
    for name, rows in (generate_table_rows() | replacements).items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def generate_table_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    labeled_rows = [
        (f'"{n}_1"', n % 2, generate_review(n % 2, rng)) for n in range(161)
    ]
    labeled_rows += [
        (f'"odd_{n}"', n % 2, text) for n, text in enumerate(EDGE_CASE_REVIEWS)
    ]
    labeled_rows += [
        ('"odd_null"', None, "great unlabelled"),
        ('"odd_ten"', 10, "poor unlabelled"),
    ]
    test_rows = [(f'"{n}_1"', generate_review(n % 2, rng)) for n in range(60)]
    test_rows += [(f'"odd_{n}"', text) for n, text in enumerate(EDGE_CASE_REVIEWS)]
    test_rows += [('"odd_copy"', test_rows[0][1])]
    nouns = "film story hero wife box plot king man child ha doe dose ash men".split()
    irregular_plurals = {
        "hero": "heroes",
        "wife": "wives",
        "man": "men",
        "child": "children",
    }
    word_pieces = [
        "[UNK]",
        "[CLS]",
        "[SEP]",
        "[PAD]",
        *POSITIVE_WORDS,
        *NEGATIVE_WORDS,
        "film",
        "##s",
        "ca",
        "##fe",
        ".",
    ]
    return {
        "labeled_reviews": labeled_rows,
        "test_reviews": test_rows,
        "unlabeled_reviews": _generate_feed_rows(rng),
        "review_lines": _generate_review_lines(labeled_rows[:161], test_rows[:60]),
        "word_vectors": _generate_word_vectors(),
        "word_probes": [(n, *probe) for n, probe in enumerate(_PROBES)],
        "stop_words": [(w, "basic") for w in BASIC_STOPWORDS]
        + [(w, "broad") for w in BROAD_STOPWORDS],
        "noun_lexicon": [(noun, irregular_plurals.get(noun)) for noun in nouns],
        "word_pieces": [
            (piece, 5_000_000_000 + 3 * n) for n, piece in enumerate(word_pieces)
        ],
        "documents": [(n, row[2]) for n, row in enumerate(labeled_rows)],
        "labels": [
            (n, row[1])
            for n, row in enumerate(labeled_rows)
            if row[1] != 0 or n % 8 == 0
        ],
    }


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    start = datetime(2024, 1, 30, 23, 30, tzinfo=UTC)
    day = timedelta(days=1)
    texts = [generate_review(n % 2, rng) for n in range(90)] + EDGE_CASE_REVIEWS
    rows = [
        (
            f'"{n}_2"',
            text,
            7 if n % 3 == 0 else n % 11,
            start + n * day / 3,
            start + n * day / 2,
        )
        for n, text in enumerate(texts)
    ]
    versions = [
        ('"edited"', "great film", 1, start + 2 * day, start + 2 * day),
        (
            '"edited"',
            "an older, awful film that arrives late",
            1,
            start,
            start + 40 * day,
        ),
        ('"tied"', "poor", 2, start, start),
        ('"tied"', "ｇood", 2, start, start),
        ('"tied"', "😍 good", None, start, start),
        ('"tied"', None, 3, start, start),
        ('"undated"', "sad", 2, None, start + 5 * day),
        ('"undated"', "happy", 2, start, start),
        ('"never_dated"', "happy", 2, None, start),
    ]
    return rows + versions + rows[:5] + [rows[0]] * 60


def _generate_review_lines(
    labeled_rows: list[tuple], test_rows: list[tuple]
) -> list[tuple]:
    files = {
        "labeled/000000.tsv": [
            "id\tsentiment\treview",
            *(f"{i}\t{s}\t{t}" for i, s, t in labeled_rows),
        ],
        "labeled/000001 [a+b].tsv": [
            "\ufeffid\tsentiment\treview\r",
            '"0_1"\t1\t"great \\"after\\" all"\r',
            "\r",
            '"a"\tpos\ttext',
            '"b"\t1.0\ttext',
            "\t1\tno id",
            '"c"\t1',
            '"d"\t0\ttab\tinside',
            '"e"\t0\t',
            ' "f",g \t1\t two\rreturns \r\r',
        ],
        "test/000000.tsv": [
            "id\treview",
            *(f"{i}\t{t}" for i, t in test_rows),
            "",
            '"1_1"\t',
        ],
        "unlabeled/000000.tsv": [
            "id\treview",
            '"0_1"\tfirst',
            '"0_1"\tsecond',
            "only an id",
        ],
    }
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return rows + rows[160:170]


def _generate_word_vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    polarities = dict.fromkeys(POSITIVE_WORDS, 2.0) | dict.fromkeys(
        NEGATIVE_WORDS, -2.0
    )
    words = [
        *POSITIVE_WORDS,
        *NEGATIVE_WORDS,
        *NOUNS,
        "not",
        "never",
        "nor",
        "child",
        "exclamation",
    ]
    vectors = {
        word: [polarities.get(word, 0.0)] * 3
        + rng.normal(size=EMBEDDING_DIM - 4).tolist()
        + [0.0]
        for word in words
    }
    vectors |= {
        "twin": vectors["king"],
        "giant": [4 * value for value in vectors["king"]],
        "opposite": [-value for value in vectors["king"]],
        "kept": [0.0] * EMBEDDING_DIM,
    }
    return list(vectors.items())


_PROBES = [
    ("similar", ["king"], None),
    ("similar", ["king"], None),
    ("analogy", ["king"], None),
    ("similar", ["good", "good", "dog"], []),
    ("similar", ["King"], None),
    ("similar", ["kept"], None),
    ("similar", ["good", None], None),
    ("similar", [], None),
    ("similar", None, ["dog"]),
    ("analogy", ["king", "woman"], ["man"]),
    ("analogy", ["king"], ["twin"]),
    ("analogy", ["king", "woman"], ["unknown"]),
    ("odd_one_out", ["good", "great", "happy", "dog"], ["good"]),
    ("odd_one_out", ["sad", "good"], None),
    ("odd_one_out", ["sad", "good", "good", None, "unknown", "kept"], None),
    ("odd_one_out", ["king", "opposite"], None),
    ("odd_one_out", ["unknown"], None),
    ("odd_one_out", None, None),
    ("other", ["king"], None),
]
