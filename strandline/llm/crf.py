"""A linear-chain conditional random field over hashed features (Lafferty et al., ICML 2001)."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from strandline.llm.characters import sizes_to_offsets, expand_counts

_LEARNING_RATE = 0.1
_FEATURE_DECAY = 0.01


class TokenSequences(NamedTuple):
    """Concatenated token sequences, with features stored once per distinct token type.

    Token i has type ``types[i]``, and sequence s spans the tokens from ``bounds[s]`` to
    ``bounds[s + 1]``. Type ``owners[j]`` has the feature with index ``features[j]``.
    """

    bounds: np.ndarray
    types: np.ndarray
    owners: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: emission ``weights`` by label and feature, and label ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, sequences: TokenSequences) -> np.ndarray:
        """Return the emission score (sum of feature weights) for each token and label."""
        type_scores = [
            np.bincount(sequences.owners, w.take(sequences.features))
            for w in self.weights
        ]
        return (
            np.stack(type_scores, axis=1)
            .take(sequences.types, axis=0)
            .astype(float, copy=False)
        )

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return the marginal probability of each label at each token, given the full sequence."""
        return forward_backward(
            self.scores(sequences), self.transitions, sequences.bounds
        )[0]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-token label marginals and the expected transition counts.

    All sequences are processed together. They are packed in time-major order, longest first, so
    the sequences still active are always the first rows of a time step.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step, rank = expand_counts(n_active)
    token_idx = bounds[longest_first][rank] + step
    offsets = sizes_to_offsets(n_active).tolist()
    step_bounds = list(zip(offsets, offsets[1:], offsets[2:]))

    potentials = scores.take(token_idx, axis=0)
    potentials = np.exp(potentials - potentials.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones((len(exp_transitions), 1))
    forward = potentials.copy()
    weighted_backward = potentials.copy()
    backward = np.ones_like(potentials)
    for prev_start, start, end in step_bounds:
        alpha = forward[start:end]
        alpha *= forward[prev_start : prev_start + end - start].dot(exp_transitions)
        alpha /= alpha.dot(ones)
    for prev_start, start, end in reversed(step_bounds):
        beta = weighted_backward[start:end].dot(
            exp_transitions.T, backward[prev_start : prev_start + end - start]
        )
        beta /= beta.dot(ones)
        weighted_backward[prev_start : prev_start + end - start] *= beta

    non_initial = np.flatnonzero(step)
    before = forward[non_initial - n_active[step[non_initial] - 1]]
    after = weighted_backward[non_initial]
    expected_counts = exp_transitions * (
        before.T @ (after / ((before @ exp_transitions * after) @ ones))
    )
    forward *= backward
    backward[token_idx] = forward / (forward @ ones)
    return backward, expected_counts


def fit_crf(
    batches: Sequence[tuple[TokenSequences, np.ndarray]],
    n_labels: int,
    n_features: int,
    n_steps: int,
) -> LinearChainCRF:
    """Fit a CRF with mini-batch AdaGrad, maximising the conditional likelihood of the labels."""
    model = LinearChainCRF(
        np.zeros((n_labels, n_features), np.float32), np.zeros((n_labels, n_labels))
    )
    weight_accum = np.ones_like(model.weights)
    transition_accum = np.ones_like(model.transitions)
    batch_features = [
        np.unique(sequences.features, return_inverse=True) for sequences, _ in batches
    ]
    batch_iter = itertools.islice(
        itertools.cycle(zip(batches, batch_features)), n_steps
    )
    for (sequences, labels), (features, inverse_idx) in batch_iter:
        errors, transition_grad = forward_backward(
            model.scores(sequences), model.transitions, sequences.bounds
        )
        errors[np.arange(len(labels)), labels] -= 1
        non_initial = np.setdiff1d(
            np.arange(len(labels)), sequences.bounds, assume_unique=True
        )
        np.subtract.at(
            transition_grad, (labels[non_initial - 1], labels[non_initial]), 1
        )

        type_errors = [np.bincount(sequences.types, err) for err in errors.T]
        weight_grad = np.stack(
            [np.bincount(inverse_idx, err[sequences.owners]) for err in type_errors]
        )
        weight_grad += _FEATURE_DECAY * model.weights[:, features]
        weight_accum[:, features] += weight_grad**2
        model.weights[:, features] -= (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_accum[:, features])
        )
        # A token has many features but only one transition, so transitions use a larger step size.
        transition_accum += transition_grad**2
        model.transitions[:] -= (
            5 * _LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
        )
    return model
