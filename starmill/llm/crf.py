"""A conditional random field (CRF) with inference by sum-product loopy belief propagation.

Arrays have one row per label and one column per node or edge, so a whole slice of documents is
processed in a few vectorised operations.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

INFERENCE_SWEEPS = 12

_TRAINING_SWEEPS = 5
_LEARNING_RATE = 0.3
_FORGETTING_RATE = 0.3
_L2 = 0.1


class EdgeGroup(NamedTuple):
    """Edges that share a potential. Neither `sources` nor `targets` may contain duplicates."""

    potential: int
    sources: np.ndarray
    targets: np.ndarray


@dataclass(frozen=True)
class Graph:
    """CRF input. `features` and `values` hold each node's feature id and value per template row."""

    allowed_labels: np.ndarray
    features: np.ndarray
    values: np.ndarray
    edges: list[EdgeGroup]


@dataclass(frozen=True)
class Field:
    """CRF log-potentials: `unary[label, feature]` and `pairwise[potential, source, target]`.

    Edges can only penalise differing labels. If agreement were rewarded, enough repeats of any
    token would outweigh all evidence to the contrary.
    """

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls, initial: "Field", graph: Graph, labels: np.ndarray, n_steps: int
    ) -> "Field":
        """Maximise L2-regularised likelihood with Adam and rate decay, using beliefs as marginals."""
        weights = [initial.unary.copy(), initial.pairwise.copy()]
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(n_steps):
            gradients = cls(*weights)._gradients(graph, labels)
            for weight, first_moment, second_moment, gradient in zip(
                weights, first_moments, second_moments, gradients
            ):
                gradient -= _L2 * weight
                first_moment += _FORGETTING_RATE * (gradient - first_moment)
                second_moment += _FORGETTING_RATE * (gradient**2 - second_moment)
                weight += (
                    _LEARNING_RATE
                    * (1 - step / n_steps)
                    * first_moment
                    / np.sqrt(second_moment + 0.1)
                )
            weights[1] = np.minimum(weights[1], 0) * (1 - np.eye(len(initial.unary)))
        return cls(*weights)

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return label marginals per node, exact on acyclic graphs within `INFERENCE_SWEEPS` hops."""
        return _normalise_columns(self._propagate(graph, INFERENCE_SWEEPS)[0])

    def _propagate(self, graph: Graph, n_sweeps: int) -> tuple[np.ndarray, list[tuple]]:
        """Return unnormalised beliefs and the forward and backward messages of each edge group.

        The sweep count is fixed, so a document's result is independent of others in the slice.
        """
        templates = zip(graph.features, graph.values)
        scores = sum(
            self.unary.take(feature_ids, axis=1) * values
            for feature_ids, values in templates
        )
        scores = np.where(graph.allowed_labels, scores, -np.inf)
        beliefs = np.exp(scores - scores.max(0))
        potentials = np.exp(self.pairwise)
        messages = [(1.0, 1.0)] * len(graph.edges)
        for _ in range(n_sweeps):
            for group_index, (potential, sources, targets) in enumerate(graph.edges):
                prev_forward, prev_backward = messages[group_index]
                source_beliefs = beliefs.take(sources, axis=1) / prev_backward
                target_beliefs = beliefs.take(targets, axis=1) / prev_forward
                forward = _normalise_columns(
                    np.einsum("st,se->te", potentials[potential], source_beliefs)
                )
                backward = _normalise_columns(
                    np.einsum("st,te->se", potentials[potential], target_beliefs)
                )
                beliefs[:, targets] = target_beliefs * forward
                beliefs[:, sources] *= backward / prev_backward
                messages[group_index] = forward, backward
        return beliefs, messages

    def _gradients(
        self, graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts for every feature and label pair."""
        beliefs, messages = self._propagate(graph, _TRAINING_SWEEPS)
        n_labels, n_features = self.unary.shape
        residuals = (np.arange(n_labels)[:, None] == labels) - _normalise_columns(
            beliefs
        )
        feature_ids = graph.features.ravel()
        unary_grad = [
            np.bincount(feature_ids, (row * graph.values).ravel(), n_features)
            for row in residuals
        ]
        pairwise_grad = np.zeros_like(self.pairwise)
        for (potential, sources, targets), (forward, backward) in zip(
            graph.edges, messages
        ):
            factor = np.exp(self.pairwise[potential])
            source_beliefs = beliefs[:, sources] / backward
            target_beliefs = beliefs[:, targets] / forward
            normaliser = (
                np.einsum("st,se->te", factor, source_beliefs) * target_beliefs
            ).sum(0)
            pairwise_grad[potential] -= factor * np.einsum(
                "se,te->st", source_beliefs / normaliser, target_beliefs
            )
            np.add.at(pairwise_grad[potential], (labels[sources], labels[targets]), 1)
        return np.array(unary_grad), pairwise_grad


def _normalise_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(0)
