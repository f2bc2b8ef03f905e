"""Weak supervision from noisy labeling functions that may abstain, with no ground truth (Ratner et al. 2016).

The label model and the classifier are both fitted on distinct rows weighted by their counts, so training cost is
independent of corpus size.
"""

from __future__ import annotations

import numpy as np

from riskloom.llm.learning import minimise_with_adam, sigmoid

# Prior accuracy of a labeling function, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY = 0.8
_PRIOR_VOTES = 10

# Assume labeling functions are better than chance, which makes the classes identifiable, but never perfect.
_RELIABILITY_RANGE = (0.55, 0.99)

_MAX_ITERATIONS = 500


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy when it does not abstain, using expectation-maximisation.

    ``votes`` has one column per function: 1 for positive, -1 for negative, 0 to abstain. Errors are assumed
    to be independent.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        posterior = compute_soft_labels(votes, reliabilities)[:, None]
        expected_correct = (
            counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
            + _PRIOR_VOTES * _PRIOR_RELIABILITY
        )
        updated = np.clip(
            expected_correct / (counts @ (votes != 0) + _PRIOR_VOTES),
            *_RELIABILITY_RANGE,
        )
        if np.allclose(updated, reliabilities, rtol=0, atol=1e-7):
            break
        reliabilities = updated
    return reliabilities


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each row is positive given its votes, or 0.5 if all labeling functions abstain."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def fit_to_soft_labels(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels. Weights that the data does not constrain stay at ``prior``."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            (counts * (sigmoid(features @ weights) - labels)) @ features
            + weights
            - prior
        )

    return minimise_with_adam(compute_gradient, prior, steps=300, rate=0.05)
