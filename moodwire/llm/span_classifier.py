"""Weakly supervised PII span classifier (Raykar et al., "Learning from Crowds", 2010).

Whether a span is PII is a latent label. A logistic regression predicts it from the span's features,
and each labeler has its own reliability, the probability that a vote it casts is correct.
Expectation-maximisation alternates between estimating each span's posterior and refitting the
reliabilities and weights. Training needs only the count of each combination of votes and features.
"""

from dataclasses import dataclass, field

import numpy as np

from moodwire.llm.span_labelers import FEATURE_SIZES, LABELERS

# The prior on labeler reliability is equivalent to 16 correct votes out of 20.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20
# Labelers are assumed to be better than random, which prevents the two classes from swapping.
RELIABILITY_RANGE = 0.6, 0.99
# Features can break ties and outweigh a weak vote, but never a reliable one.
MAX_FEATURE_LOG_ODDS = 1.0
_L2_PENALTY = 2.0
_ITERATIONS, _TOLERANCE = 200, 1e-6


@dataclass(frozen=True)
class SpanClassifier:
    """Span classifier for one entity type. An unfitted model uses majority vote."""

    reliabilities: np.ndarray = field(
        default_factory=lambda: np.full(len(LABELERS), PRIOR_RELIABILITY)
    )
    weights: np.ndarray = field(default_factory=lambda: np.zeros(sum(FEATURE_SIZES)))

    @classmethod
    def fit(
        cls, votes: np.ndarray, features: np.ndarray, counts: np.ndarray
    ) -> "SpanClassifier":
        """Fit on distinct rows of votes and features, weighted by their occurrence ``counts``."""
        model, inputs = cls(), _one_hot(features)
        probs = model.chances(votes, features)
        for _ in range(_ITERATIONS):
            n_correct = (counts * probs) @ (votes > 0) + (counts * (1 - probs)) @ (
                votes < 0
            )
            n_votes = counts @ (votes != 0)
            reliabilities = (n_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
                n_votes + PRIOR_VOTES
            )
            weights = _update_weights(model.weights, inputs, probs, counts)
            model = cls(np.clip(reliabilities, *RELIABILITY_RANGE), weights)
            prev_probs = probs
            probs = model.chances(votes, features)
            if np.abs(probs - prev_probs).max() < _TOLERANCE:
                break
        return model

    def chances(self, votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each span is PII."""
        limit = MAX_FEATURE_LOG_ODDS
        feature_log_odds = np.clip(_one_hot(features) @ self.weights, -limit, limit)
        vote_log_odds = votes @ np.log(self.reliabilities / (1 - self.reliabilities))
        return _logistic(feature_log_odds + vote_log_odds)


def _update_weights(
    weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Take one L2-regularised logistic regression step. A Hessian upper bound avoids overshoot."""
    gradient = (
        inputs.T @ (counts * (targets - _logistic(inputs @ weights)))
        - _L2_PENALTY * weights
    )
    hessian_bound = (inputs.T * counts) @ inputs / 4 + _L2_PENALTY * np.eye(
        len(weights)
    )
    return weights + np.linalg.solve(hessian_bound, gradient)


def _one_hot(features: np.ndarray) -> np.ndarray:
    return np.hstack(
        [np.eye(size)[column] for column, size in zip(features.T, FEATURE_SIZES)]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
