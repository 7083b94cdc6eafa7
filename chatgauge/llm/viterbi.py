"""Batched Viterbi decoding.

`scores` has one row per item and one column per label, with the sequences concatenated row-wise.
Ties are broken in favor of the lower label, backtracking from the last item.
"""

from collections.abc import Callable

import numpy as np


def _decode(
    scores: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    forward_step: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    longest_first = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    steps = np.arange(1, lengths.max(initial=0))
    active_counts = np.searchsorted(-lengths[longest_first], -steps)

    path_scores = scores.astype(np.float64)
    for step, count in zip(steps, active_counts):
        current = starts[:count] + step
        path_scores[current] += forward_step(path_scores[current - 1])
    labels = path_scores.argmax(axis=1)
    for step, count in zip(steps[::-1], active_counts[::-1]):
        prev = starts[:count] + step - 1
        labels[prev] = (path_scores[prev] + transitions.T[labels[prev + 1]]).argmax(
            axis=1
        )
    return labels


def decode_labels(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the best-path labels, where `transitions[a, b]` scores label `b` following `a`."""
    return _decode(
        scores,
        lengths,
        transitions,
        lambda prev: (prev[:, :, None] + transitions).max(axis=1),
    )


def decode_with_switch_penalty(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Decode with a fixed `penalty` per label change, in time linear in the number of labels."""
    transitions = penalty * (np.eye(scores.shape[1]) - 1)
    return _decode(
        scores,
        lengths,
        transitions,
        lambda prev: np.maximum(prev, prev.max(axis=1, keepdims=True) - penalty),
    )
