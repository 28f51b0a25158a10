"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over hashed features.

Sequences are concatenated and delimited by the offsets in `bounds`. Features are passed as one array
of weight-table row indices per feature template.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from tidemill.llm.arrays import TimeMajorLayout
from tidemill.llm.learning import Adam

OUTSIDE, BEGIN, INSIDE = range(3)
NUM_TAGS = 3


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, layout: TimeMajorLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal tag probabilities for each column of `emissions` and the expected transition counts."""
    exp_emissions = np.exp(emissions - emissions.max(axis=0))
    exp_transitions = np.exp(transitions)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    expected_counts = np.zeros_like(exp_transitions)
    for prev, curr in layout.steps():
        forward[:, curr] *= exp_transitions.T @ forward[:, prev]
        forward[:, curr] /= forward[:, curr].sum(axis=0)
    for prev, curr in layout.steps(backwards=True):
        weighted_backward = exp_emissions[:, curr] * backward[:, curr]
        message = exp_transitions @ weighted_backward
        expected_counts += exp_transitions * (
            (forward[:, prev] / (forward[:, prev] * message).sum(axis=0))
            @ weighted_backward.T
        )
        backward[:, prev] = message / message.sum(axis=0)
    return forward * backward / (forward * backward).sum(axis=0), expected_counts


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tag path for each sequence, given one row of `emissions` per token."""
    layout = TimeMajorLayout(bounds)
    path_scores = emissions[layout.order]
    for prev, curr in layout.steps():
        path_scores[curr] += (path_scores[prev, :, None] + transitions).max(axis=1)
    tags = path_scores.argmax(axis=1)
    for prev, curr in layout.steps(backwards=True):
        tags[prev] = (path_scores[prev] + transitions.T[tags[curr]]).argmax(axis=1)
    return layout.restore(tags)


@dataclass(frozen=True)
class ChainModel:
    """Linear-chain CRF with a feature-by-tag `weights` matrix and a tag-to-tag `transitions` score matrix."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[np.ndarray],
        tags: np.ndarray,
        bounds: np.ndarray,
        num_features: int,
        steps: int,
        weight_decay: float,
    ) -> "ChainModel":
        """Maximise the log-likelihood of the tag sequences with an L2 penalty of `weight_decay / 2 * ||w||^2`."""
        layout = TimeMajorLayout(bounds)
        observed_counts = np.zeros((NUM_TAGS, NUM_TAGS))
        tags = tags[layout.order]
        for prev, curr in layout.steps():
            np.add.at(observed_counts, (tags[prev], tags[curr]), 1)
        active_features, feature_ids = np.unique(
            np.stack(features)[:, layout.order], return_inverse=True
        )
        feature_ids, one_hot_tags = (
            feature_ids.reshape(len(features), -1),
            np.eye(NUM_TAGS)[:, tags],
        )

        weights = np.zeros((NUM_TAGS, len(active_features)))
        transitions = np.zeros((NUM_TAGS, NUM_TAGS))
        # Early gradients are much larger than later ones, so Adam's moving average must decay quickly.
        optimizer = Adam([weights, transitions], 0.2, steps, memory=0.85)
        for _ in range(steps):
            marginals, expected_counts = forward_backward(
                sum(weights.take(ids, axis=1) for ids in feature_ids),
                transitions,
                layout,
            )
            weight_grads = [
                sum(
                    np.bincount(ids, errors, len(active_features))
                    for ids in feature_ids
                )
                for errors in marginals - one_hot_tags
            ]
            optimizer.step(
                np.array(weight_grads) + weight_decay * weights,
                expected_counts - observed_counts + weight_decay * transitions,
            )
        weight_table = np.zeros((num_features, NUM_TAGS), np.float32)
        weight_table[active_features] = weights.T
        return cls(weight_table, transitions)

    def decode(
        self,
        features: Iterable[np.ndarray],
        bounds: np.ndarray,
        inside_allowed: np.ndarray,
    ) -> np.ndarray:
        """Return the highest-scoring tags for each sequence, permitting INSIDE only where `inside_allowed` is true.

        If a token's OUTSIDE emission score leads by more than its two transitions could offset, it is
        OUTSIDE on the best path. This holds for nearly all prose tokens, so Viterbi runs only on the
        short ambiguous segments between them.
        """
        emissions = sum(self.weights.take(ids, axis=0) for ids in features)
        transitions = self.transitions
        emissions[~inside_allowed, INSIDE] = -np.inf
        max_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0) + (
            transitions - transitions[OUTSIDE]
        ).max(axis=1)
        span_upper_bound = np.maximum(
            emissions[:, BEGIN] + max_gain[BEGIN],
            emissions[:, INSIDE] + max_gain[INSIDE],
        )
        ambiguous = np.flatnonzero(span_upper_bound > emissions[:, OUTSIDE])

        is_boundary = np.zeros(len(emissions) + 1, bool)
        is_boundary[bounds] = True
        follows_outside = (np.diff(ambiguous, prepend=-2) > 1) & ~is_boundary[ambiguous]
        precedes_outside = (
            np.diff(ambiguous, append=len(emissions) + 1) > 1
        ) & ~is_boundary[ambiguous + 1]
        scores = (
            emissions[ambiguous]
            + np.outer(follows_outside, transitions[OUTSIDE])
            + np.outer(precedes_outside, transitions[:, OUTSIDE])
        )
        segment_bounds = np.append(
            np.flatnonzero(follows_outside | is_boundary[ambiguous]), len(ambiguous)
        )
        tags = np.full(len(emissions), OUTSIDE)
        tags[ambiguous] = viterbi(scores, transitions, segment_bounds)
        return tags
