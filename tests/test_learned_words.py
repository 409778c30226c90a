"""Test jobs that learn and apply word ids, abbreviations and a lexicon from the corpus."""

from __future__ import annotations

import re

import pytest
from reelmood.plans import corpus
from reelmood.sources.storage import Location, Versions
from tests.made_up_tables import write_tables
from tests.statements import STATEMENTS
from tests.support import assert_same_rows, run_sql


def write_review_tables(
    data_dir, labeled_rows: list[tuple], test_rows: list[tuple]
) -> str:
    return write_tables(
        data_dir,
        labeled_reviews=labeled_rows,
        test_reviews=test_rows,
        unlabeled_reviews=[],
    )


def get_latest_version(spark, store_dir) -> Location:
    return Versions(Location(spark, str(store_dir))).latest()


def reviews(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, review string")


@pytest.mark.parametrize(
    "job",
    [
        corpus.split_sentences_learned,
        corpus.encode_corpus_vocabulary,
        corpus.induce_lemma_map,
        corpus.embedding_coverage,
    ],
)
def test_jobs_handle_empty_training_corpus(spark, tmp_path, job):
    data_dir = write_review_tables(tmp_path, [], [("a", "Zorks. Hm"), ("b", None)])
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, STATEMENTS[job.__name__]))
