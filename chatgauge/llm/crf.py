"""A linear-chain conditional random field, small enough to be fitted on a sample in memory."""

from typing import NamedTuple

import numpy as np

from chatgauge.llm.viterbi import decode_labels

_ITERATIONS = 120
# Rprop: a parameter's step size grows while its gradient keeps the same sign and shrinks otherwise.
_FIRST_STEP = 0.1
_LONGEST_STEP = 1.0
_GROWTH = 1.2
_SHRINKAGE = 0.5


class LinearChainCRF(NamedTuple):
    """CRF parameters: emission `weights[feature, label]` and `transitions[label, next_label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for concatenated sequences, using Viterbi decoding."""
        return decode_labels(features @ self.weights, lengths, self.transitions)


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


def compute_marginals(
    model: LinearChainCRF, features: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-item label marginals and expected transition counts using forward-backward."""
    scores = features @ model.weights
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    transitions = np.exp(model.transitions)
    starts = np.cumsum(lengths) - lengths
    indices_by_step = [
        starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]

    forward = _normalize(emissions)
    backward = np.ones_like(emissions)
    expected_transitions = np.zeros_like(transitions)
    for indices in indices_by_step:
        forward[indices] = _normalize(
            forward[indices - 1] @ transitions * emissions[indices]
        )
    for indices in reversed(indices_by_step):
        prev_alpha = forward[indices - 1]
        weighted_beta = emissions[indices] * backward[indices]
        prev_beta = weighted_beta @ transitions.T
        expected_transitions += transitions * (
            prev_alpha.T
            @ (weighted_beta / (prev_alpha * prev_beta).sum(1, keepdims=True))
        )
        backward[indices - 1] = _normalize(prev_beta)
    return _normalize(forward * backward), expected_transitions


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    prior: LinearChainCRF,
    prior_variance: float = 1.0,
) -> LinearChainCRF:
    """Fit a MAP estimate to labelled sequences, with a Gaussian prior centred on `prior`.

    The fewer examples there are, the closer the result stays to `prior`.
    """
    one_hot = np.eye(len(prior.transitions))[labels]
    successor_indices = np.setdiff1d(
        np.arange(len(labels)), np.cumsum(lengths) - lengths
    )
    observed_counts = np.vstack(
        [
            features.T @ one_hot,
            one_hot[successor_indices - 1].T @ one_hot[successor_indices],
        ]
    )

    prior_mean = np.vstack(prior)
    parameters = prior_mean.copy()
    step_sizes = np.full_like(prior_mean, _FIRST_STEP)
    signs = 0
    # The weights and transitions are views of `parameters`, which the loop updates in place.
    model = LinearChainCRF(*np.split(parameters, [len(prior.weights)]))
    for _ in range(_ITERATIONS):
        marginals, expected_transitions = compute_marginals(model, features, lengths)
        gradient = observed_counts - np.vstack(
            [features.T @ marginals, expected_transitions]
        )
        signs, prev_signs = (
            np.sign(gradient - (parameters - prior_mean) / prior_variance),
            signs,
        )
        factors = np.where(signs == prev_signs, _GROWTH, _SHRINKAGE)
        step_sizes = np.minimum(step_sizes * factors, _LONGEST_STEP)
        parameters += signs * step_sizes
    return model
