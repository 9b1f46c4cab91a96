"""A linear-chain conditional random field (CRF) with training and decoding vectorised over thousands of sequences."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from kilnwatch.llm.support.words import counts_to_offsets, concat_ranges

CONTEXT_RADIUS = 2
"""Number of words on each side of a token whose features contribute to its label."""


class Sequences:
    """A batch of sequences packed in time-major order, built from concatenated ``symbols`` and sequence ``lengths``.

    ``features`` has one row of feature ids per symbol, and its last row is the padding beyond sequence boundaries.
    Each time step is a slice of ``tokens``. Sequences are sorted longest first, so those still active at a step are a
    prefix of the previous step.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, features: np.ndarray
    ) -> None:
        self.features = features
        batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        sequence_ids = np.argsort(-lengths, kind="stable")[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        self.tokens = counts_to_offsets(lengths)[sequence_ids] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        self.steps = [
            slice(*bounds)
            for bounds in pairwise(counts_to_offsets(batch_sizes).tolist())
        ]
        positions = self.tokens + CONTEXT_RADIUS * (sequence_ids + 1)
        padded = np.full(
            len(symbols) + CONTEXT_RADIUS * (len(lengths) + 1), len(features) - 1
        )
        padded[positions] = symbols[self.tokens]
        self.around = [
            padded[positions + shift]
            for shift in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
        ]


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights`` indexed by feature, window position and label, and label-to-label ``transitions``.

    Feature 0 always has zero weight.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, sequences: Sequences) -> np.ndarray:
        symbol_scores = self.weights[sequences.features].sum(axis=1)
        return sum(
            symbol_scores[:, position].take(symbols, axis=0)
            for position, symbols in enumerate(sequences.around)
        )

    def viterbi(self, sequences: Sequences) -> np.ndarray:
        """Return the most likely labels in input order, breaking ties by the lowest label id."""
        scores = np.ascontiguousarray(self.emissions(sequences).T)
        for prev_step, step in pairwise(sequences.steps):
            scores[:, step] += (
                scores[:, None, _continuing_slice(prev_step, step)]
                + self.transitions[:, :, None]
            ).max(axis=0)
        for step, prev_step in pairwise(reversed(sequences.steps)):
            scores[:, _continuing_slice(prev_step, step)] += self.transitions[
                :, scores[:, step].argmax(axis=0)
            ]
        labels = np.empty(len(sequences.tokens), np.int64)
        labels[sequences.tokens] = scores.argmax(axis=0)
        return labels

    def expectations(self, sequences: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
        emissions = self.emissions(sequences).astype(float)
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions, dtype=float)
        forward = _normalise_rows(exp_emissions)
        backward = np.ones_like(exp_emissions)
        counts = np.zeros_like(exp_transitions)
        for prev_step, step in pairwise(sequences.steps):
            forward[step] = _normalise_rows(
                forward[_continuing_slice(prev_step, step)]
                @ exp_transitions
                * exp_emissions[step]
            )
        for step, prev_step in pairwise(reversed(sequences.steps)):
            rows = _continuing_slice(prev_step, step)
            weighted_backward = exp_emissions[step] * backward[step]
            unscaled_backward = weighted_backward @ exp_transitions.T
            scale = (forward[rows] * unscaled_backward).sum(axis=1, keepdims=True)
            backward[rows] = unscaled_backward / scale
            counts += (forward[rows] / scale).T @ weighted_backward * exp_transitions
        return forward * backward, counts


def fit_crf(
    sequences: Sequences,
    labels: np.ndarray,
    n_features: int,
    n_labels: int,
    epochs: int = 100,
    l2_penalty: float = 0.05,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised log-likelihood of ``labels`` with full-batch AdaGrad."""
    crf = Crf(
        np.zeros((n_features, 2 * CONTEXT_RADIUS + 1, n_labels), np.float32),
        np.zeros((n_labels, n_labels), np.float32),
    )
    labels = labels[sequences.tokens]
    observed = np.zeros((n_labels, n_labels))
    for prev_step, step in pairwise(sequences.steps):
        np.add.at(
            observed, (labels[_continuing_slice(prev_step, step)], labels[step]), 1
        )

    accumulators = [np.ones(crf.weights.shape), np.ones(crf.transitions.shape)]
    for _ in range(epochs):
        residuals, expected = crf.expectations(sequences)
        residuals[np.arange(len(labels)), labels] -= 1
        residuals_by_label = np.ascontiguousarray(residuals.T)
        symbol_grads = [
            [
                np.bincount(symbols, row, len(sequences.features))
                for row in residuals_by_label
            ]
            for symbols in sequences.around
        ]
        grads = [
            l2_penalty * crf.weights.astype(float),
            l2_penalty * crf.transitions + expected - observed,
        ]
        np.add.at(
            grads[0], sequences.features, np.transpose(symbol_grads, (2, 0, 1))[:, None]
        )
        grads[0][0] = 0
        for params, grad, accumulator in zip(
            (crf.weights, crf.transitions), grads, accumulators
        ):
            accumulator += grad**2
            params -= grad / np.sqrt(accumulator)
    return crf


def _continuing_slice(prev_step: slice, step: slice) -> slice:
    """Return the part of ``prev_step`` whose sequences continue into ``step``."""
    return slice(prev_step.start, prev_step.start + step.stop - step.start)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
