"""Test k-means convergence and the similarity of trained word vectors."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from reelmood.plans import cleaning_sql, corpus_sql, embeddings
from tests.made_up_tables import generate_table_rows
from tests.support import run_sql, fraction_more_similar

VECTORS = {
    term: np.float32(vector).astype(float)
    for term, vector in generate_table_rows()["word_vectors"]
}


def assert_converged(rows) -> None:
    points = np.array([VECTORS[r.term] for r in rows])
    labels = np.array([r.cluster for r in rows])
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in set(labels)]
    )
    min_sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    assert sorted(row.term for row in rows) == sorted(VECTORS)
    assert np.allclose([row.squared_distance for row in rows], min_sq_distances)


def test_bag_of_centroids_is_consistent_with_word_clusters(spark, made_up):
    rows = embeddings.word_clusters(spark, made_up).collect()
    assert_converged(rows)
    cluster_by_term = {row.term: row.cluster for row in rows}
    assert set(cluster_by_term.values()) == set(range(len(VECTORS) // 5))

    expected = []
    for review in run_sql(made_up, cleaning_sql.CLEAN_LETTERS).to_pylist():
        counts = Counter(
            cluster_by_term[token]
            for token in review["tokens"]
            if token in cluster_by_term
        )
        clusters_and_counts = sorted(counts), [
            counts[cluster] for cluster in sorted(counts)
        ]
        expected.append(
            (review["split"], review["id"], counts.total(), *clusters_and_counts)
        )
    actual = embeddings.bag_of_centroids(spark, made_up).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_cluster_count_is_capped_at_distinct_vector_count(spark, made_up):
    rows = embeddings.word_clusters_best_of_ten(spark, made_up).collect()
    cluster_by_term = {row.term: row.cluster for row in rows}
    assert cluster_by_term["king"] == cluster_by_term["twin"]
    assert set(cluster_by_term.values()) == set(range(len(VECTORS) - 1))
    assert rows[0].run_costs == pytest.approx([0] * 10, abs=1e-9)


def test_kmeans_converges_with_low_inertia_on_supplied_embedding(spark, supplied):
    data_dir = supplied / "sf0.001"
    clusters = embeddings.word_clusters(spark, str(data_dir)).toPandas()
    rows = clusters.merge(pd.read_parquet(data_dir / "word_vectors.parquet"))
    points = np.stack(rows["vector"].tolist()).astype(float)
    centroids = pd.DataFrame(points).groupby(rows["cluster"]).mean().to_numpy()
    min_sq_distances = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).min(
        axis=1
    ) + (points**2).sum(axis=1)
    assert len(centroids) >= 0.95 * (len(points) // 5)
    assert np.isclose(rows["squared_distance"], min_sq_distances).mean() >= 0.99
    assert rows["squared_distance"].sum() <= 0.35 * points.var(axis=0).sum() * len(
        points
    )


@pytest.mark.parametrize(
    "job", [embeddings.train_word_vectors, embeddings.train_word_vectors_large]
)
@pytest.mark.parametrize(
    "scale", ["sf0.01", pytest.param("sf0.1", marks=pytest.mark.full_size)]
)
def test_sentiment_synonyms_have_similar_vectors(spark, supplied, job, scale):
    data_dir = supplied / scale
    embedding = job(spark, str(data_dir)).toPandas().set_index("term")
    vectors = np.stack(embedding["vector"].tolist())
    norms = np.linalg.norm(vectors, axis=1)
    assert fraction_more_similar(embedding["vector"], "good", "great") < 0.1
    assert fraction_more_similar(embedding["vector"], "bad", "poor") < 0.1
    if job is embeddings.train_word_vectors:
        sentences = run_sql(data_dir, corpus_sql.SENTENCE_CORPUS)["words"].to_pylist()
        counts = Counter(word for words in sentences for word in words)
        assert embedding["occurrences"].to_dict() == {
            w: n for w, n in counts.items() if n >= 40
        }
        assert vectors.shape[1] == 300 and np.allclose(norms, 1, atol=1e-4)
    else:
        assert vectors.shape[1] == 500 and embedding["occurrences"].min() == 20
