"""Fit small models to count tables aggregated by Spark."""

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-8


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def fit_logistic_regression(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit logistic regression weights to rows with `positives` successes out of `totals` trials.

    Uses Newton's method with step halving. The weights are L2-regularised towards `prior` with
    strength `pull`, so empty input returns the prior.
    """

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        log_loss = totals @ np.logaddexp(0, margins) - positives @ margins
        return log_loss + pull / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        grad = features.T @ (totals * probs - positives) + pull * (weights - prior)
        hessian = features.T * (totals * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(prior)), grad)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, prior_accuracy: float, prior_strength: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's probability of being positive by EM.

    Each row of `votes` is a pattern of 1, -1 or 0 (abstain), with its frequency in `counts`.
    Labelers are assumed to err independently, each with a single accuracy (the one-coin model of
    Dawid and Skene, 1979) of at least 0.5. `prior_accuracy` is weighted as `prior_strength` votes.
    """
    accuracy = np.full(votes.shape[1], prior_accuracy)
    # Single-vote patterns carry no information about accuracy and would only slow convergence.
    overlap_counts = counts * (np.abs(votes).sum(axis=1) > 1)
    total_votes = overlap_counts @ np.abs(votes) + prior_strength
    for _ in range(_MAX_ITERATIONS):
        posterior = sigmoid(votes @ logit(accuracy))
        correct_votes = (overlap_counts * posterior) @ (votes > 0) + (
            overlap_counts * (1 - posterior)
        ) @ (votes < 0)
        accuracy = np.maximum(
            (correct_votes + prior_strength * prior_accuracy) / total_votes, 0.5
        )
    return accuracy, posterior
