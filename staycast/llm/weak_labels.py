"""Train a classifier by weak supervision, using votes from noisy labelers instead of ground-truth labels.

Both fitting functions take distinct vote patterns and their counts, so they cover a whole corpus
at a cost that depends only on the number of labelers.
"""

import numpy as np

# The prior is 8 correct votes out of 10. Reliability is clipped to stay above chance and below perfect accuracy.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_RELIABILITY_RANGE = (0.6, 0.99)
_RIDGE = 0.01
_TOLERANCE = 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy, excluding abstentions, and each vote pattern's positive-class probability.

    Votes are 1, -1 or 0 (abstain). Expectation-maximisation alternates between inferring labels from weighted votes
    and re-estimating reliabilities from those labels. A pattern where all labelers abstain is negative.
    """
    reliability = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    while True:
        positive_prob = sigmoid(votes @ np.log(reliability / (1 - reliability)))
        n_correct = (counts * positive_prob) @ (votes > 0) + (
            counts * (1 - positive_prob)
        ) @ (votes < 0)
        updated = np.clip(
            (n_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            *_RELIABILITY_RANGE
        )
        if np.abs(updated - reliability).max() < _TOLERANCE:
            return updated, np.where(votes.any(axis=1), positive_prob, 0.0)
        reliability = updated


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to probabilistic targets using Newton's method with backtracking."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + _RIDGE * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + _RIDGE * weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while (
            np.abs(step).max() >= _TOLERANCE
            and compute_loss(weights - step) >= current_loss
        ):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            return weights
        weights -= step
