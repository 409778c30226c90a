"""A skip-chain conditional random field (Sutton and McCallum, ICML workshop 2004).

Besides its neighbours, a token is linked to distant similar tokens in two ways: their potentials
are max-pooled per label, and skip edges between consecutive occurrences score label disagreement.
The skip edges create cycles, so marginals are computed with loopy belief propagation.
Label 0 is the background label, with a fixed potential of 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmood.llm.units import sorted_unique
from reelmood.sources.storage import Location

# Weight of the group's maximum potential when blended with a token's own potential.
SHARED_FRACTION = 0.8
# Use a fixed iteration count so a text's labels do not depend on the other texts in its batch.
SWEEPS = 6
# Minimum number of batches a feature must occur in; rarer features would cause overfitting.
MIN_BATCHES = 3
EPOCHS = 6
LEARNING_RATE = 0.5


class Graph(NamedTuple):
    """A token graph with a row of hashed ``features`` and a similar-token group id for each token.

    ``edges`` holds the earlier and later endpoints for each edge type. Within a type, a token has
    at most one edge in each direction.
    """

    features: np.ndarray
    groups: np.ndarray
    edges: Sequence[tuple[np.ndarray, np.ndarray]]


class Beliefs(NamedTuple):
    """Label probabilities per token and expected label-pair counts per edge type."""

    marginals: np.ndarray
    pairs: np.ndarray


def propagate_beliefs(
    potentials: np.ndarray,
    edges: Sequence[tuple[np.ndarray, np.ndarray]],
    couplings: np.ndarray,
    sweeps: int = SWEEPS,
) -> Beliefs:
    """Run sum-product belief propagation. ``potentials`` and ``couplings`` are in log space."""
    beliefs = np.exp(potentials - potentials.max(axis=1, keepdims=True))
    factors = np.exp(couplings)
    messages = [np.ones((2, len(earlier), potentials.shape[1])) for earlier, _ in edges]
    for _ in range(sweeps):
        for endpoints, factor, incoming in zip(edges, factors, messages):
            for source, target, transition in ((0, 1, factor), (1, 0, factor.T)):
                message = _normalise_rows(
                    (beliefs[endpoints[source]] / incoming[source]) @ transition
                )
                beliefs[endpoints[target]] *= message / incoming[target]
                incoming[target] = message
    pairs = []
    for endpoints, factor, incoming in zip(edges, factors, messages):
        earlier, later = beliefs[np.array(endpoints)] / incoming
        totals = (earlier @ factor * later).sum(axis=1, keepdims=True)
        pairs.append((earlier / totals).T @ later * factor)
    return Beliefs(_normalise_rows(beliefs), np.array(pairs))


@dataclass(frozen=True, eq=False)
class SkipChainCrf:
    """A CRF with ``weights`` indexed by feature and label, plus a final zero row for unknown features.

    ``couplings`` score the label pairs of each edge type. Their diagonals are 0, so repetition
    alone never accumulates into evidence for a label.
    """

    features: pa.Array
    weights: np.ndarray
    couplings: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[tuple[Graph, np.ndarray]], n_labels: int
    ) -> SkipChainCrf:
        """Fit on one or more labelled graphs by maximising the approximate likelihood with AdaGrad."""
        all_features = np.concatenate(
            [sorted_unique(graph.features.ravel()) for graph, _ in batches]
        )
        unique_features, counts = np.unique(all_features, return_counts=True)
        vocabulary = pa.array(unique_features[counts >= min(MIN_BATCHES, len(batches))])
        couplings = np.zeros((len(batches[0][0].edges), n_labels, n_labels))
        model = cls(vocabulary, np.zeros((len(vocabulary) + 1, n_labels)), couplings)
        parameters = model.weights, model.couplings
        accumulators = [np.ones_like(param) for param in parameters]
        for batch in [
            (model._rows(graph), graph, labels) for graph, labels in batches
        ] * EPOCHS:
            for param, accumulator, grad in zip(
                parameters, accumulators, model._gradient(*batch)
            ):
                accumulator += grad**2
                param += LEARNING_RATE * grad / np.sqrt(accumulator)
        return model

    @classmethod
    def load(cls, file: Location) -> SkipChainCrf:
        saved = file.read_json()
        features = pa.array(saved["features"], pa.uint64())
        return cls(features, np.array(saved["weights"]), np.array(saved["couplings"]))

    def save(self, file: Location) -> None:
        """Save the model to a new JSON file. Training words are stored only as hashes."""
        file.write_json({name: values.tolist() for name, values in vars(self).items()})

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the probability of each label for each token."""
        potentials, _ = self._potentials(self._rows(graph), graph.groups)
        return propagate_beliefs(potentials, graph.edges, self.couplings).marginals

    def _rows(self, graph: Graph) -> np.ndarray:
        indices = pc.index_in(graph.features.ravel(), self.features).fill_null(
            len(self.features)
        )
        return indices.to_numpy().reshape(graph.features.shape)

    def _potentials(
        self, rows: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return potentials by token and label, and a mask of each group's highest-scoring tokens."""
        scores = sum(self.weights.take(column, axis=0) for column in rows.T)
        group_max = np.full_like(scores, -np.inf)
        for label_max, label_scores in zip(group_max.T, scores.T):
            np.maximum.at(label_max, groups, label_scores)
        pooled = group_max[groups]
        return scores + SHARED_FRACTION * (pooled - scores), scores == pooled

    def _gradient(
        self, rows: np.ndarray, graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        potentials, is_group_max = self._potentials(rows, graph.groups)
        beliefs = propagate_beliefs(potentials, graph.edges, self.couplings)
        identity = np.eye(self.weights.shape[1])
        one_hot = identity[labels]
        residuals = one_hot - beliefs.marginals
        group_grad = _sum_by_key(graph.groups, residuals, len(labels))
        group_grad /= np.maximum(
            _sum_by_key(graph.groups, is_group_max, len(labels)), 1
        )
        score_grad = residuals + SHARED_FRACTION * (
            is_group_max * group_grad[graph.groups] - residuals
        )
        weight_grad = _sum_by_key(
            rows.ravel(), score_grad.repeat(rows.shape[1], axis=0), len(self.weights)
        )
        weight_grad[-1] = weight_grad[:, 0] = 0
        observed_pairs = np.array(
            [one_hot[earlier].T @ one_hot[later] for earlier, later in graph.edges]
        )
        return weight_grad, (observed_pairs - beliefs.pairs) * (1 - identity)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def _sum_by_key(keys: np.ndarray, rows: np.ndarray, n_keys: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(keys, column, n_keys) for column in rows.T]
    ).astype(float)
