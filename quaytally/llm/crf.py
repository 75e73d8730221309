"""A linear-chain conditional random field with binary labels, vectorized over many sequences.

The tokens of all sequences are concatenated into flat arrays. With binary labels, each forward or
backward message is a scalar: the odds of the positive label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_SCORE = 30.0
_CONVERGENCE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores a label sequence by summing its parameters over the positive tokens.

    `weights` holds the feature weights. `bias` is added for every positive token, and `coupling`
    is the transition weight added for every pair of consecutive positive tokens.
    """

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-token marginals: P(positive), and P(token and its successor both positive).

        `features` holds weight indices, with one row per feature type and one column per token.
        `is_start` is a boolean mask of the tokens that begin a sequence.
        """
        scores = self.bias + self.weights[features].sum(axis=0, dtype=np.float64)
        odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
        transition_factor = np.exp(self.coupling)
        is_end = np.roll(is_start, -1)
        forward = _forward_messages(odds, is_start, transition_factor)
        backward = _forward_messages(odds[::-1], is_end[::-1], transition_factor)[::-1]
        token_probs = _odds_to_probability(forward * backward / odds)
        transition_probs = _odds_to_probability(
            transition_factor * np.roll(backward, -1)
        )
        return token_probs, np.where(is_end, 0.0, token_probs * transition_probs)


def fit_crf(
    features: np.ndarray,
    is_start: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    *,
    penalty: float = 0.1,
    steps: int = 60,
    learning_rate: float = 1.0,
) -> ChainCrf:
    """Maximize the log-likelihood of `labels`, with an L2 `penalty`, using full-batch AdaGrad."""
    feature_ids, local_ids = np.unique(features, return_inverse=True)
    local_ids = local_ids.reshape(features.shape)
    num_positive_pairs = np.sum(labels[:-1] & labels[1:] & ~is_start[1:])
    params = np.zeros(len(feature_ids) + 2)
    grad_sq_sum = np.ones(len(feature_ids) + 2)
    params[-2] = np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5))
    for _ in range(steps):
        token_probs, pair_probs = ChainCrf(params[:-2], *params[-2:]).marginals(
            local_ids, is_start
        )
        errors = token_probs - labels
        gradient = penalty * params
        gradient[:-2] += sum(
            np.bincount(row, errors, len(feature_ids)) for row in local_ids
        )
        gradient[-2:] += errors.sum(), pair_probs.sum() - num_positive_pairs
        grad_sq_sum += gradient**2
        params -= learning_rate * gradient / np.sqrt(grad_sq_sum)
    weights = np.zeros(num_features, np.float32)
    weights[feature_ids] = params[:-2]
    return ChainCrf(weights, *params[-2:].tolist())


def _forward_messages(
    odds: np.ndarray, is_start: np.ndarray, transition_factor: float
) -> np.ndarray:
    """Compute the forward messages: each token's odds given that token and the preceding ones.

    Instead of looping over positions, update all tokens at once, then repeat for those whose
    predecessor changed. A token's influence decays geometrically, so few iterations are needed.
    """
    messages = odds.copy()
    has_predecessor = np.append(~is_start, False)
    pending = np.flatnonzero(has_predecessor)
    while pending.size:
        prev_messages = messages[pending - 1]
        updated = (
            odds[pending]
            * (1 + transition_factor * prev_messages)
            / (1 + prev_messages)
        )
        changed = np.abs(updated - messages[pending]) > _CONVERGENCE_TOLERANCE * updated
        messages[pending] = updated
        pending = pending[changed] + 1
        pending = pending[has_predecessor[pending]]
    return messages


def _odds_to_probability(odds: np.ndarray) -> np.ndarray:
    return odds / (1 + odds)
