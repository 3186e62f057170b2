"""A linear-chain conditional random field (CRF) in which tag 0 means "outside any span"."""

from __future__ import annotations

import numpy as np

from vectormill.llm.arrays import run_slices

OUTSIDE = 0
ROUNDING_TOLERANCE = 1e-3


def loss_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute negative log-likelihood gradients with respect to `scores` and `transitions`.

    `scores` has shape (step, row, tag). Each sequence starts from and ends in the outside tag.
    """
    emissions = np.exp(scores - scores.max(axis=2, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward, backward = np.zeros((2, len(scores) + 1, *scores.shape[1:]), scores.dtype)
    forward[0, :, OUTSIDE] = backward[-1, :, OUTSIDE] = 1
    for step in range(len(scores)):
        alpha = forward[step] @ exp_transitions * emissions[step]
        forward[step + 1] = alpha / alpha.sum(axis=1, keepdims=True)
        beta = backward[-1 - step] @ exp_transitions.T * emissions[-1 - step]
        backward[-2 - step] = beta / beta.sum(axis=1, keepdims=True)

    marginals = forward @ exp_transitions * backward
    totals = marginals.sum(axis=2, keepdims=True)
    transition_grad = exp_transitions * np.tensordot(
        forward / totals, backward, ([0, 1], [0, 1])
    )
    path = np.pad(tags, ((1, 1), (0, 0)))
    np.subtract.at(transition_grad, (path[:-1], path[1:]), 1)
    return (marginals / totals)[:-1] - np.eye(len(exp_transitions), dtype=scores.dtype)[
        tags
    ], transition_grad


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the best tag sequence for (tag, step) scores, with an outside tag on either side."""
    best_scores = transitions[OUTSIDE] + scores[:, 0]
    backpointers = []
    for step_scores in scores.T[1:]:
        candidate_scores = best_scores[:, None] + transitions
        backpointers.append(candidate_scores.argmax(axis=0).tolist())
        best_scores = candidate_scores.max(axis=0) + step_scores
    path = [(best_scores + transitions[:, OUTSIDE]).argmax()]
    for previous_tags in reversed(backpointers):
        path.append(previous_tags[path[-1]])
    return np.array(path[::-1])


def best_tags(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the same tags as `viterbi`, pruning positions that cannot be part of a span.

    A position is a candidate only if some interval containing it outscores the all-outside path
    after entry and exit transition costs, assuming the best tag and transition at every step.
    This upper bound is computed with prefix sums.
    """
    relative = transitions.astype(np.float64) - transitions[OUTSIDE, OUTSIDE]
    max_inside = relative[1:, 1:].max()
    boundary_cost = (
        max_inside - relative[OUTSIDE, 1:].max() - relative[1:, OUTSIDE].max()
    )
    prefix_gain = np.zeros(scores.shape[1] + 1)
    np.cumsum(
        scores[1:].max(axis=0) - scores[OUTSIDE] + max_inside, out=prefix_gain[1:]
    )
    max_gain = np.maximum.accumulate(prefix_gain[:0:-1])[::-1] - np.minimum.accumulate(
        prefix_gain[:-1]
    )
    is_candidate = max_gain > boundary_cost - ROUNDING_TOLERANCE
    tags = np.zeros(len(max_gain), np.int8)
    for segment in run_slices(is_candidate):
        if is_candidate[segment.start]:
            tags[segment] = viterbi(scores[:, segment], relative)
    return tags
