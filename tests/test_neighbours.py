"""Compare nearest-neighbour searches with a brute-force NumPy reference."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from reelmood.plans import embeddings, embeddings_sql
from tests.made_up_tables import write_tables
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def cosines(supplied) -> pd.DataFrame:
    embedding = pd.read_parquet(
        supplied / "sf0.001" / "word_vectors.parquet"
    ).sort_values("term")
    vectors = np.stack(embedding["vector"].tolist()).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors[norms > 0] / norms[norms > 0, None]
    terms = embedding["term"][norms > 0]
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    return pd.DataFrame(similarities, terms, terms)


def test_exact_search_returns_top_five_neighbours(spark, supplied, cosines):
    actual = embeddings.nearest_words(spark, str(supplied / "sf0.001")).toPandas()
    top_indices = np.argsort(-cosines.to_numpy().round(9), axis=1, kind="stable")[:, :5]
    expected = cosines.index[top_indices.ravel()].tolist()
    assert actual.sort_values(["term", "rank"])["neighbor"].tolist() == expected


def test_approximate_search_reaches_90_percent_recall(spark, supplied, cosines):
    actual = embeddings.approx_nearest_words(
        spark, str(supplied / "sf0.001")
    ).toPandas()
    rows, columns = (
        cosines.index.get_indexer(actual[name]) for name in ("term", "neighbor")
    )
    similarities = cosines.to_numpy()
    assert np.allclose(actual["cosine"], similarities[rows, columns])
    assert not actual.duplicated(["term", "neighbor"]).any()
    top_five_cutoffs = np.partition(similarities, -5, axis=1)[:, -5]
    assert (actual["cosine"] >= top_five_cutoffs[rows] - 1e-9).sum() >= 0.9 * 5 * len(
        similarities
    )


@pytest.mark.parametrize("count", [1, 9])
def test_approximate_search_handles_single_distinct_vector(spark, tmp_path, count):
    data_dir = write_tables(
        tmp_path, word_vectors=[(f"w{n}", [1.0, 2.0]) for n in range(count)]
    )
    expected = run_sql(data_dir, embeddings_sql.NEAREST_WORDS)
    assert_same_rows(embeddings.approx_nearest_words(spark, data_dir), expected)


def test_queries_without_results_do_not_affect_other_queries(spark, made_up):
    rows = embeddings.explore_word_vectors(spark, made_up).collect()
    answers = {(row.question, row.rank): row.term for row in rows}
    assert len(answers) == len(rows) == 3 + 4 * 5 + 3
    assert answers["paris london berlin tokyo", 0] is None
    assert answers["cat dog bird fish", 1] == "dog"
    assert (answers["king", 1], answers["king", 2]) == ("giant", "twin")
    assert not {answers["king woman -man", rank] for rank in (1, 2, 3)} & {
        "king",
        "woman",
        "man",
    }
