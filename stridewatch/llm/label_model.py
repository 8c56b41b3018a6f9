"""Weak supervision from labeler votes, without ground truth (Dawid and Skene, 1979; Ratner et al., 2016).

Both models need only the count of each pattern of votes and features. Spark aggregates these over all spans,
and the number of patterns is bounded by the number of labelers and features, regardless of data size.
"""

import numpy as np

# Prior accuracy of a labeler, and the weight of that prior as a number of spans.
PRIOR_RELIABILITY = 0.8
PRIOR_PSEUDOCOUNT = 10.0
# Clip the class prior so votes can still override it for PII types that are rare or common among their candidates.
MIN_CLASS_SHARE = 0.25
RIDGE_PENALTY = 0.01

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 1000


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, known_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's PII probability by expectation-maximisation.

    Votes are 1, -1 or 0 (abstain). Labelers are assumed to make independent errors and be no worse than chance.
    The ``known_positive`` patterns are known to be PII, which makes the two classes identifiable.
    """
    has_vote = votes.any(axis=1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    class_prior = 0.5
    for _ in range(_MAX_ITERATIONS):
        posteriors = np.where(
            known_positive,
            1.0,
            _sigmoid(_logit(class_prior) + votes @ _logit(reliabilities)),
        )
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        estimates = (expected_correct + PRIOR_RELIABILITY * PRIOR_PSEUDOCOUNT) / (
            counts @ np.abs(votes) + PRIOR_PSEUDOCOUNT
        )
        class_prior = (
            (counts * posteriors)[has_vote].sum() + PRIOR_PSEUDOCOUNT / 2
        ) / (counts[has_vote].sum() + PRIOR_PSEUDOCOUNT)
        class_prior = np.clip(class_prior, MIN_CLASS_SHARE, 1 - MIN_CLASS_SHARE)
        previous = reliabilities
        reliabilities = np.maximum(estimates, 0.5)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    # Pattern matching yields many false positives, so a span with no positive vote is treated as non-PII.
    return reliabilities, posteriors * (votes > 0).any(axis=1)


def fit_logistic(
    features: np.ndarray, counts: np.ndarray, soft_labels: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression to soft labels using damped Newton steps, and return the weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (soft_labels - predicted)) - RIDGE_PENALTY * weights
        )
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + RIDGE_PENALTY * np.eye(len(weights)), gradient)
        weights += step / max(1.0, np.abs(features @ step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
