"""Toxicity scoring by weighted k-nearest-neighbour voting over labelled examples.

Texts are compared by the exact cosine similarity of their TF-IDF vectors over the examples' full
vocabulary. A few insults can make a long text toxic, and IDF alone would only find neighbours on
the same topic. Each term's IDF is therefore multiplied by a power of one plus its chi-squared
statistic against the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.batches import lengths_to_offsets
from reelmood.llm.block_max import BlockMaxIndex, SparseRows
from reelmood.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from reelmood.llm.shuffles import save_table
from reelmood.llm.units import (
    Texts,
    WordUnits,
    iter_batch_slices,
    iter_chunk_bounds,
    is_run_start,
    get_parent_indices,
    sorted_unique,
)
from reelmood.runtime import share, ship_library

MAX_POSTINGS = 5_000_000
# Weight of a non-toxic prior added to every vote to limit the influence of distant neighbours.
PRIOR_WEIGHT = 1.0
CALIBRATION_ITERATIONS = 100
TERM_ENCODING_CHUNKS = 16

_SCORE_SCHEMA = (
    "score double, evidence array<struct<doc_id long, toxic int, similarity double>>"
)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """An index of labelled examples and a logistic calibration from votes to probabilities.

    ``terms`` holds the sorted 64-bit hashes of the vocabulary and ``weights`` the term weights.
    """

    terms: np.ndarray
    weights: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def vectors(self, texts: Texts) -> SparseRows:
        return _to_unit_vectors(_count_terms(texts, self.terms), self.weights)

    def vote(
        self, neighbour_indices: np.ndarray, similarities: np.ndarray
    ) -> np.ndarray:
        """Return the fraction of toxic neighbours, weighted by squared cosine similarity."""
        weights = similarities**2
        is_toxic = np.append(self.labels, 0)[neighbour_indices]
        return (weights * is_toxic).sum(axis=1) / (weights.sum(axis=1) + PRIOR_WEIGHT)

    def score(self, texts: Texts) -> pa.StructArray:
        indices, similarities, _ = self.index.search(
            self.vectors(texts), self.neighbours
        )
        scores = _sigmoid(
            self.slope * self.vote(indices, similarities) + self.intercept
        )
        is_match = similarities > 0
        matches = pa.StructArray.from_arrays(
            [
                self.doc_ids[indices[is_match]],
                self.labels[indices[is_match]],
                similarities[is_match],
            ],
            ["doc_id", "toxic", "similarity"],
        )
        offsets = pa.array(lengths_to_offsets(is_match.sum(axis=1)), pa.int32())
        evidence = pa.ListArray.from_arrays(offsets, matches)
        return pa.StructArray.from_arrays(
            [pa.array(scores), evidence], ["score", "evidence"]
        )


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    neighbours: int = 15,
    emphasis: float = 2.0,
    max_examples: int = MAX_EXAMPLES,
    max_postings: int = MAX_POSTINGS,
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents in ``labels_df`` (``doc_id, toxic``).

    Examples are sampled in id-hash order and never truncated, up to ``max_examples`` examples and
    ``max_postings`` postings (distinct words per text, summed over texts). These limits keep the
    broadcast model below 350 MB. Examples are deduplicated by text and label.

    Words are lowercased alphanumeric runs. The vocabulary contains every word in the examples, and
    document frequencies are computed over all of ``documents_df``. ``emphasis`` is the exponent of
    the chi-squared weight; 0 gives plain TF-IDF. Scores are calibrated on leave-one-out votes. If
    there are no examples, every score is 0.5.
    """
    ship_library(documents_df.sparkSession)
    sample_df = sample_labelled_examples(documents_df, labels_df, "toxic", max_examples)
    doc_ids, is_toxic, terms, vectors = _collect_example_counts(sample_df, max_postings)
    chi2_weights = (1 + _chi_squared(vectors, is_toxic, len(terms))) ** emphasis
    weights = _compute_idf(documents_df, terms) * chi2_weights
    vectors = _to_unit_vectors(vectors, weights)
    order = _argsort_by_leading_term(vectors, len(terms))
    vectors = vectors.take(order)
    index = BlockMaxIndex(vectors, len(terms))
    model = ToxicityModel(
        terms, weights, index, doc_ids[order], is_toxic[order], neighbours
    )
    return _fit_platt_scaling(model, vectors)


def score_toxicity(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and the nearest examples as ``evidence``.

    The score depends only on the text, which is never truncated. A text with no vocabulary words,
    including a null or empty one, has no evidence and is scored as a non-toxic vote. Similarity
    ties are broken deterministically. Each input row produces one output row, so empty input gives
    empty output. Other columns are ignored and no shuffle is required.
    """
    broadcast_model = share(documents_df.sparkSession, model)

    @F.arrow_udf(_SCORE_SCHEMA)
    def score(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.score(texts[rows])
                for rows in iter_batch_slices(texts)
            ]
        )

    return documents_df.select("doc_id", score("text").alias("scored")).select(
        "doc_id", "scored.*"
    )


def _collect_example_counts(
    sample_df: DataFrame, max_postings: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, SparseRows]:
    """Collect the examples' ids, labels, vocabulary and term counts to the driver."""

    @F.arrow_udf("array<struct<word long, count int>>")
    def count_words(texts: pa.Array) -> pa.Array:
        slice_counts = (_count_words(texts[rows]) for rows in iter_batch_slices(texts))
        return pa.concat_arrays(
            [_to_list_array(*word_counts) for word_counts in slice_counts]
        )

    deduplicated_df = sample_df.groupBy("text", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    examples_df = save_table(
        deduplicated_df.select("doc_id", "label", count_words("text").alias("words"))
    )
    # The unpartitioned window only processes the sample's ids and sizes.
    running_total = F.sum(F.size("words")).over(
        Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    selected_df = examples_df.select(
        "doc_id", (running_total <= max_postings).alias("fits")
    ).filter("fits")
    table = (
        examples_df.join(F.broadcast(selected_df), "doc_id", "left_semi")
        .orderBy("doc_id")
        .toArrow()
    )
    doc_ids, labels, word_lists = table.columns
    terms, term_counts = _encode_word_counts(word_lists)
    return doc_ids.to_numpy().copy(), labels.to_numpy().copy(), terms, term_counts


def _encode_word_counts(word_lists: pa.ChunkedArray) -> tuple[np.ndarray, SparseRows]:
    """Convert lists of ``word, count`` into a sorted vocabulary and a sparse term-count matrix."""
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())

    def iter_chunks() -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for start, end in iter_chunk_bounds(
            offsets, offsets[-1] // TERM_ENCODING_CHUNKS + 1
        ):
            words, counts = word_lists[start:end].combine_chunks().flatten().flatten()
            yield slice(
                offsets[start], offsets[end]
            ), words.to_numpy(), counts.to_numpy()

    terms = np.empty(0, np.int64)
    for _, words, _ in iter_chunks():
        terms = sorted_unique(np.concatenate([terms, words]))
    term_counts = SparseRows(
        offsets, np.empty(offsets[-1], np.int32), np.empty(offsets[-1], np.int32)
    )
    for entries, words, counts in iter_chunks():
        term_counts.terms[entries], term_counts.values[entries] = (
            np.searchsorted(terms, words),
            counts,
        )
    return terms, term_counts


def _chi_squared(counts: SparseRows, labels: np.ndarray, n_terms: int) -> np.ndarray:
    """Compute each term's chi-squared statistic against the labels, with Yates' correction.

    The correction avoids overweighting a term that appears in a single toxic example.
    """
    n_examples = len(labels)
    n_toxic = int(labels.sum())
    doc_freq = np.zeros(n_terms)
    toxic_freq = np.zeros(n_terms)
    for rows, chunk in counts.pieces():
        np.add.at(doc_freq, chunk.terms, 1.0)
        np.add.at(
            toxic_freq,
            chunk.terms[(labels[rows] == 1).repeat(np.diff(chunk.offsets))],
            1.0,
        )
    corrected_diff = np.maximum(
        np.abs(n_examples * toxic_freq - n_toxic * doc_freq) - n_examples / 2, 0
    )
    marginal_product = (
        doc_freq * (n_examples - doc_freq) * n_toxic * (n_examples - n_toxic)
    )
    return n_examples * corrected_diff**2 / np.maximum(marginal_product, 1)


def _compute_idf(documents_df: DataFrame, terms: np.ndarray) -> np.ndarray:
    broadcast_terms = share(documents_df.sparkSession, terms)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freq = np.zeros(len(broadcast_terms.value) + 1, np.int64)
        for batch in batches:
            doc_freq[-1] += len(batch)
            for rows in iter_batch_slices(batch["text"]):
                np.add.at(
                    doc_freq,
                    _count_terms(batch["text"][rows], broadcast_terms.value).terms,
                    1,
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freq), "found": doc_freq[doc_freq > 0]}
        )

    partial_counts_df = documents_df.select("text").mapInArrow(
        count_documents, "term long, found long"
    )
    term_indices, counts = (
        partial_counts_df.groupBy("term").sum("found").toArrow().columns
    )
    broadcast_terms.destroy()
    doc_freq = np.bincount(term_indices.to_numpy(), counts.to_numpy(), len(terms) + 1)
    return np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1])) + 1


def _count_words(texts: Texts) -> tuple[np.ndarray, SparseRows]:
    """Return the distinct word hashes and sparse per-text counts that index into them."""
    words = WordUnits.folded(texts)
    encoded = pc.dictionary_encode(words.codes().view(np.int64))
    text_word_keys = get_parent_indices(words.bounds) << 32 | encoded.indices.to_numpy()
    unique_keys, counts = np.unique(text_word_keys, return_counts=True)
    offsets = lengths_to_offsets(np.bincount(unique_keys >> 32, minlength=len(texts)))
    return encoded.dictionary.to_numpy(), SparseRows(
        offsets, unique_keys.astype(np.int32), counts
    )


def _count_terms(texts: Texts, terms: np.ndarray) -> SparseRows:
    hashes, counts = _count_words(texts)
    term_indices = np.searchsorted(terms, hashes)
    in_vocab = term_indices < len(terms)
    in_vocab[in_vocab] = terms[term_indices[in_vocab]] == hashes[in_vocab]
    entry_mask = in_vocab[counts.terms]
    offsets = lengths_to_offsets(entry_mask)[counts.offsets]
    return SparseRows(
        offsets, term_indices[counts.terms[entry_mask]], counts.values[entry_mask]
    )


def _to_list_array(hashes: np.ndarray, counts: SparseRows) -> pa.ListArray:
    fields = hashes[counts.terms], counts.values.astype(np.int32)
    entries = pa.StructArray.from_arrays(fields, ["word", "count"])
    return pa.ListArray.from_arrays(pa.array(counts.offsets, pa.int32()), entries)


def _to_unit_vectors(counts: SparseRows, weights: np.ndarray) -> SparseRows:
    vectors = counts._replace(values=counts.values.astype(float))
    for _, chunk in vectors.pieces():
        tf_idf = (1 + np.log(chunk.values)) * weights[chunk.terms]
        row_indices = get_parent_indices(chunk.offsets)
        chunk.values[:] = (
            tf_idf / np.sqrt(np.bincount(row_indices, tf_idf**2))[row_indices]
        )
    return vectors


def _argsort_by_leading_term(vectors: SparseRows, n_terms: int) -> np.ndarray:
    """Return a sort order that clusters vectors with the same leading term into index blocks.

    A vector's leading term is the one that contributes most to its total similarity to all vectors.
    """
    n_vectors = len(vectors.offsets) - 1
    term_totals = np.zeros(n_terms)
    for _, chunk in vectors.pieces():
        np.add.at(term_totals, chunk.terms, chunk.values)
    max_scores = np.zeros(n_vectors)
    leading_terms = np.full(n_vectors, -1)
    for rows, chunk in vectors.pieces():
        row_indices = rows.start + get_parent_indices(chunk.offsets)
        scores = chunk.values * term_totals[chunk.terms]
        np.maximum.at(max_scores, row_indices, scores)
        top_entries = np.flatnonzero(scores == max_scores[row_indices])
        top_entries = top_entries[is_run_start(row_indices[top_entries])]
        leading_terms[row_indices[top_entries]] = chunk.terms[top_entries]
    return np.lexsort((-max_scores, leading_terms))


def _fit_platt_scaling(model: ToxicityModel, vectors: SparseRows) -> ToxicityModel:
    """Fit Platt scaling to the leave-one-out votes using Newton's method."""
    neighbour_indices, similarities, _ = model.index.search(
        vectors, model.neighbours + 1
    )
    is_not_self = neighbour_indices != np.arange(len(neighbour_indices))[:, None]
    in_top_k = is_not_self & (np.cumsum(is_not_self, axis=1) <= model.neighbours)
    votes = model.vote(neighbour_indices, similarities * in_top_k)
    n_toxic = model.labels.sum()
    n_non_toxic = (1 - model.labels).sum()
    targets = np.where(
        model.labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)
    )
    features = np.column_stack([votes, np.ones_like(votes)])
    coefficients = np.zeros(2)
    for _ in range(CALIBRATION_ITERATIONS):
        probabilities = _sigmoid(features @ coefficients)
        hessian = features.T @ (
            features * (probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.pinv(hessian) @ (features.T @ (targets - probabilities))
        coefficients += step / max(1.0, np.abs(step).max())
    return replace(model, slope=coefficients[0], intercept=coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
