"""Test reports against SQL or brute-force references, and the effect of each pipeline stage."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelmood.llm import queries, queries_sql
from reelmood.llm.shuffles import save_table
from reelmood.llm.tokenization import DEFAULT_TOKENIZER
from tests.llm.corpora import (
    get_longest_text_by_id,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    make_duplicate_rows,
)
from tests.llm.test_decontamination import reference_edit_distance
from tests.llm.test_jaccard_join import find_connected_components, find_similar_pairs
from tests.llm.test_repeats import removed_bytes, mask_to_spans

TEXTS = get_longest_text_by_id(make_duplicate_rows()[25:] + make_edge_case_rows())
BENCHMARK_ITEMS = [
    replace_random_words(generate_text(2, 20), 1, 4),
    replace_random_words(generate_text(2, 20), 2, 5),
    generate_text(1, 15),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("tables")
    docs_df = create_documents_df(spark, list(TEXTS.items()))
    tables = {
        "documents": docs_df,
        "pages": docs_df.selectExpr(
            "doc_id page_id", "'http://a.example/' url", "text html"
        ),
        "benchmark": spark.createDataFrame(
            list(enumerate(BENCHMARK_ITEMS)), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_archived_pages_marks_later_duplicates_as_revisits(spark, folder):
    first_id_by_html, expected = {}, []
    for page_id, html in TEXTS.items():
        first_id = first_id_by_html.setdefault(html, page_id)
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append((page_id, len(html.encode()), digest, *record))
    assert sorted(queries.archived_pages(spark, folder).collect()) == expected


def test_similar_documents_report_matches_brute_force(spark, folder):
    pairs = find_similar_pairs(TEXTS.items())
    components = find_connected_components(TEXTS, pairs)
    degrees = Counter(np.ravel(pairs))
    expected = [
        (doc_id, root_id, degrees[doc_id]) for doc_id, root_id in components.items()
    ]
    assert sorted(queries.similar_documents(spark, folder).collect()) == expected


def test_contamination_report_matches_reference_edit_distance(spark, folder):
    rows = sorted(queries.benchmark_contamination(spark, folder).collect())
    for row, (doc_id, text) in zip(rows, TEXTS.items(), strict=True):
        candidates = [
            (n, *reference_edit_distance(item.split(), text.split()))
            for n, item in enumerate(BENCHMARK_ITEMS)
        ]
        matches = [
            match
            for match in candidates
            if 5 * match[1] <= len(BENCHMARK_ITEMS[match[0]].split())
        ]
        assert row == (doc_id, bool(matches), matches)
    assert {match.item_id for row in rows for match in row.matches} == {0, 2}


def test_repeated_bytes_report_matches_brute_force(spark, folder):
    rows = sorted(queries.without_repeated_bytes(spark, folder).collect())
    masks = removed_bytes(list(TEXTS.values()), 100)
    for row, (doc_id, text), mask in zip(rows, TEXTS.items(), masks, strict=True):
        deduped_hash = hashlib.sha256(
            bytes(byte for byte, removed in zip(text.encode(), mask) if not removed)
        )
        assert row == (
            doc_id,
            len(mask),
            sum(mask),
            len(mask_to_spans(mask)),
            deduped_hash.hexdigest(),
        )


def test_token_reports_match_reference_tokenizer(spark, folder):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    ids_by_doc = {
        n: tokenizer.encode(text, add_special_tokens=False).ids
        for n, text in TEXTS.items()
    }
    lengths_df = queries.token_lengths(spark, folder).select("length", "n_documents")
    assert dict(lengths_df.collect()) == Counter(map(len, ids_by_doc.values()))
    packed_counts = Counter()
    for piece in sorted(queries.packed_sequences(spark, folder).collect()):
        token_ids = np.array([*ids_by_doc[piece.doc_id], 1], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : packed_counts[piece.doc_id]]
        )
    assert packed_counts == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in ids_by_doc.items()
    }


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.without_repeated_passages, queries_sql.WITHOUT_REPEATED_PASSAGES),
        (queries.without_common_lines, queries_sql.WITHOUT_COMMON_LINES),
    ],
    ids=["passages", "lines"],
)
def test_report_matches_reference_sql(spark, supplied, report, statement):
    conn = duckdb.connect()
    conn.read_parquet(f"{supplied}/sf0.001/documents.parquet").create_view("documents")
    expected = conn.sql(statement).fetchall()
    assert sorted(report(spark, f"{supplied}/sf0.001").collect()) == sorted(expected)


def test_quality_report_base_counts_match_reference_sql(spark, supplied):
    conn = duckdb.connect()
    conn.read_parquet(f"{supplied}/sf0.01/documents.parquet").create_view("documents")
    expected = conn.sql(queries_sql.BASE_QUALITY_COUNTS)
    quality_df = queries.quality_verdicts(spark, f"{supplied}/sf0.01")
    assert sorted(quality_df.select(expected.columns).collect()) == sorted(
        expected.fetchall()
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    benchmark_text = generate_text(500, 25)
    clean_rows = [
        (n, f"{generate_text(n, 80 + n)}\nAll rights reserved") for n in range(40)
    ]
    low_quality_rows = [
        (100 + n, generate_text(100 + n, 80 + 3 * n).replace(" ", "### "))
        for n in range(12)
    ]
    overlapping_rows = [
        (200, replace_random_words(generate_text(3, 83), 1, 1)),
        (201, f"{generate_text(201, 50)} {benchmark_text} {generate_text(202, 20)}"),
    ]
    labels = [(n, 1) for n in range(30)] + [(100 + n, 0) for n in range(9)]
    tables = {"labels": (labels, "doc_id long, quality int")}
    tables["benchmark"] = [(1, benchmark_text)], "item_id long, text string"
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(f"{tmp_path}/{name}.parquet")
    docs_df = create_documents_df(
        spark, clean_rows + low_quality_rows + overlapping_rows + make_edge_case_rows()
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text"))

    input_dtypes = docs_df.dtypes
    remaining_ids = [row.doc_id for row in docs_df.collect()]
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = save_table(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_dtypes
        previous_ids = remaining_ids
        remaining_ids = [row.doc_id for row in docs_df.collect()]
        dropped_by_stage[name] = set(previous_ids) - set(remaining_ids)
    assert dropped_by_stage == {
        "quality_rules": {*range(100, 112), 901, 902, 903, 905},
        "line_dedup": set(),
        "near_duplicates": {200, 2**62},
        "decontamination": {201},
    }
    assert len(remaining_ids) == len(set(remaining_ids))
    assert docs_df.filter("text LIKE '%rights%' OR n_chars != length(text)").isEmpty()
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert {row.doc_id for row in packed_df.collect()} == set(remaining_ids) - {None}


def test_pipeline_handles_empty_tables(spark, supplied, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{supplied}/sf0.001/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
