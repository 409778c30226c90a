"""Test common line removal against a pure Python reference."""

from __future__ import annotations

from collections import Counter, defaultdict

from reelmood.llm.line_dedup import remove_common_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

LINE_VARIANTS = [
    "Accept Cookies",
    " accept cookies\r",
    "\x0bACCEPT COOKIES\x0c",
    "Accept  cookies",
]
CORPUS = [
    *(
        (
            n,
            f"{LINE_VARIANTS[n % 4]}\n{generate_text(n, 8)}\n\n \nÉTÉ Sale\n{generate_text(n, 8)}",
        )
        for n in range(16)
    ),
    *((20 + n, f"été sale\n{generate_text(n + 20, 5)}\nÉtÉ SALE") for n in range(3)),
    *((30 + n, "in nine\nin nine\nin ten") for n in range(9)),
    (30, "in nine"),
    (None, "in ten\n"),
    *make_edge_case_rows(),
]


def make_dedup_key(line: str) -> bytes:
    return line.encode().strip().lower()


def test_removes_lines_in_at_least_ten_documents_and_preserves_order(spark):
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in CORPUS:
        for line in (text or "").split("\n"):
            doc_ids_by_key[make_dedup_key(line)].add(doc_id)
    common_keys = {key for key, ids in doc_ids_by_key.items() if key and len(ids) >= 10}
    assert common_keys == {b"accept cookies", "ÉtÉ sale".encode(), b"in ten"}

    expected = Counter()
    for doc_id, text in CORPUS:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if make_dedup_key(line) not in common_keys
        ]
        row = (
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
            (doc_id, text, *CONFLICTING_COLUMNS),
        )
        expected[row] += 1
    assert (
        Counter(
            map(
                tuple, remove_common_lines(create_documents_df(spark, CORPUS)).collect()
            )
        )
        == expected
    )


def test_keeps_lines_shorter_than_min_length(spark):
    documents_df = create_documents_df(spark, [(1, "éé\nabc"), (2, "abc\néé")])
    result_df = remove_common_lines(documents_df, min_documents=2, min_length=3)
    assert [row.text for row in result_df.collect()] == ["éé", "éé"]


def test_empty_input_returns_no_rows(spark):
    assert remove_common_lines(create_documents_df(spark, [])).collect() == []
