"""Weak supervision: estimate the reliability of noisy labelers from their agreement, then train on the soft labels.

Both steps operate on counts of distinct signal patterns, of which there are at most ``2 ** n_signals`` regardless of
corpus size. Each labeler has a fixed polarity: it votes only positive (``supports``) or only negative, or abstains.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Priors, each weighted as PRIOR_PSEUDOCOUNT spans: the fraction of positive spans, and the rates at which a labeler
# votes on spans of its own class and of the opposite class.
PRIOR_PSEUDOCOUNT = 10
PRIOR_POSITIVE_RATE = 0.2
PRIOR_SUPPORT_RATE = 0.6
PRIOR_OBJECTION_RATE = 0.25
PRIOR_ERROR_RATE = 0.05

# Without ground truth, the two classes are identifiable only by assuming that labelers are far better than chance.
MAX_ERROR_RATE = 0.15
MIN_SUPPORT_RATE, MAX_HIT_RATE = 0.3, 0.9
MIN_HITS_PER_ERROR = 4

# With the prior weights, a positive prediction requires two more positive votes than negative votes.
PRIOR_BIAS, PRIOR_VOTE_WEIGHT = -4.5, 3.0

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class LabelerReliabilities:
    """The positive class prior (``share``) and per-labeler rates of correct (``hits``) and wrong (``errors``) votes."""

    supports: np.ndarray
    share: float
    hits: np.ndarray
    errors: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of 0/1 ``votes``, assuming conditional independence."""
        p_if_pos = np.where(self.supports, self.hits, self.errors)
        p_if_neg = np.where(self.supports, self.errors, self.hits)
        log_ratio = votes @ np.log(p_if_pos / p_if_neg) + (1 - votes) @ np.log(
            (1 - p_if_pos) / (1 - p_if_neg)
        )
        return _sigmoid(np.log(self.share / (1 - self.share)) + log_ratio)

    @classmethod
    def estimate(
        cls, votes: np.ndarray, counts: np.ndarray, supports: np.ndarray
    ) -> LabelerReliabilities:
        """Fit by expectation-maximisation (Dawid and Skene, 1979) on ``votes`` patterns weighted by ``counts``."""
        prior_hits = np.where(supports, PRIOR_SUPPORT_RATE, PRIOR_OBJECTION_RATE)
        model = cls(
            supports,
            PRIOR_POSITIVE_RATE,
            prior_hits,
            np.full(len(supports), PRIOR_ERROR_RATE),
        )

        def vote_rates(weights: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
            return ((weights * votes).sum(axis=0) + PRIOR_PSEUDOCOUNT * prior) / (
                weights.sum(axis=0) + PRIOR_PSEUDOCOUNT
            )

        probs = model.posteriors(votes)
        for _ in range(_MAX_ITERATIONS):
            own_class_counts = counts[:, None] * np.where(
                supports, probs[:, None], 1 - probs[:, None]
            )
            hits = np.clip(
                vote_rates(own_class_counts, prior_hits),
                MIN_SUPPORT_RATE * supports,
                MAX_HIT_RATE,
            )
            errors = np.minimum(
                vote_rates(counts[:, None] - own_class_counts, PRIOR_ERROR_RATE),
                MAX_ERROR_RATE,
            )
            pos_rate = (counts @ probs + PRIOR_PSEUDOCOUNT * PRIOR_POSITIVE_RATE) / (
                counts.sum() + PRIOR_PSEUDOCOUNT
            )
            model = cls(
                supports, pos_rate, hits, np.minimum(errors, hits / MIN_HITS_PER_ERROR)
            )
            prev_probs, probs = probs, model.posteriors(votes)
            if np.allclose(prev_probs, probs, rtol=0, atol=_TOLERANCE):
                break
        return model


def train_classifier(
    signals: np.ndarray,
    counts: np.ndarray,
    soft_labels: np.ndarray,
    supports: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression on ``signals`` against ``soft_labels`` and return its bias and weights.

    The leading signals are the votes; the rest are features that no labeler uses. An L2 penalty shrinks the weights
    towards a simple vote count, which therefore dominates where the corpus has few examples.
    """
    features = np.column_stack([np.ones(len(signals)), signals])
    prior = np.zeros(features.shape[1])
    prior[: 1 + len(supports)] = [
        PRIOR_BIAS,
        *np.where(supports, PRIOR_VOTE_WEIGHT, -PRIOR_VOTE_WEIGHT),
    ]

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - soft_labels * logits)
            + np.square(weights - prior).sum() / 2
        )

    weights = prior
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + weights - prior
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
