"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001).

All functions operate on batches of sequences: one row per token, with `offsets` marking sequence
boundaries. They iterate over token positions and vectorize across all sequences long enough to
have that position, so no padding is needed.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from reelsift.llm.arrays import lengths_to_offsets, ranges


def _tokens_by_position(offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by their position within each sequence."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [starts[:count] + position for position, count in enumerate(active_counts)]


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the labels on each sequence's highest-scoring path. Ties go to the lower label."""
    positions = _tokens_by_position(offsets)
    scores = emissions.copy()
    for tokens in positions[1:]:
        scores[tokens] += (scores[tokens - 1, :, None] + transitions).max(axis=1)
    labels = scores.argmax(axis=1)
    for tokens in reversed(positions[1:]):
        labels[tokens - 1] = (
            scores[tokens - 1] + transitions.T[labels[tokens]]
        ).argmax(axis=1)
    return labels


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal label probabilities and the expected transition counts."""

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    positions = _tokens_by_position(offsets)
    exp_emit = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_trans = np.exp(transitions)
    forward = normalize(exp_emit)
    backward = np.ones_like(exp_emit)
    for tokens in positions[1:]:
        forward[tokens] = normalize(forward[tokens - 1] @ exp_trans * exp_emit[tokens])
    for tokens in reversed(positions[1:]):
        backward[tokens - 1] = normalize(
            (backward[tokens] * exp_emit[tokens]) @ exp_trans.T
        )

    next_tokens = np.delete(np.arange(len(exp_emit)), offsets[:-1])
    prefix_scores = forward[next_tokens - 1]
    suffix_scores = backward[next_tokens] * exp_emit[next_tokens]
    totals = (prefix_scores @ exp_trans * suffix_scores).sum(axis=1, keepdims=True)
    return (
        normalize(forward * backward),
        (prefix_scores / totals).T @ suffix_scores * exp_trans,
    )


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with emission weights per (feature, label) and transition weights per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        shape: tuple[int, int],
        epochs: int = 12,
        batch_size: int = 256,
        learning_rate: float = 0.5,
    ) -> Self:
        """Maximize conditional likelihood with AdaGrad. `shape` is (num_features, num_labels)."""
        unique_features, feature_indices = np.unique(features, return_inverse=True)
        model = cls(
            np.zeros((len(unique_features), shape[1])), np.zeros((shape[1], shape[1]))
        )
        params = (model.weights, model.transitions)
        accumulators = [np.ones_like(param) for param in params]
        lengths = np.diff(offsets)
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            order = rng.permutation(len(lengths))
            for low, high in pairwise([*range(0, len(order), batch_size), len(order)]):
                seq_ids = order[low:high]
                tokens = ranges(offsets[seq_ids], lengths[seq_ids])
                batch = (
                    feature_indices[tokens],
                    labels[tokens],
                    lengths_to_offsets(lengths[seq_ids]),
                )
                for param, accumulator, grad in zip(
                    params, accumulators, model.gradients(*batch)
                ):
                    accumulator += grad**2
                    param -= learning_rate * grad / np.sqrt(accumulator)

        weights = np.zeros(shape, dtype=np.float32)
        weights[unique_features] = model.weights
        return cls(weights, model.transitions.astype(np.float32))

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return per-label emission scores, given one row of feature IDs per token."""
        return sum(self.weights.take(column, axis=0) for column in features.T)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence."""
        return viterbi(self.emissions(features), self.transitions, offsets)

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients (expected minus observed counts)."""
        errors, trans_grads = forward_backward(
            self.emissions(features), self.transitions, offsets
        )
        errors[np.arange(len(labels)), labels] -= 1
        next_tokens = np.delete(np.arange(len(labels)), offsets[:-1])
        np.subtract.at(trans_grads, (labels[next_tokens - 1], labels[next_tokens]), 1)
        weight_grads = [
            np.bincount(
                features.ravel(), np.repeat(error, features.shape[1]), len(self.weights)
            )
            for error in errors.T
        ]
        return np.column_stack(weight_grads), trans_grads
