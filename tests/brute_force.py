"""Naive reference implementations used to validate the Spark results."""

import numpy as np


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def fit_least_squares(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(with_intercept(features), labels)[0]


def huber_loss(residuals: np.ndarray, threshold: float) -> float:
    abs_error = np.abs(residuals)
    return np.where(
        abs_error <= threshold,
        abs_error**2 / 2,
        threshold * (abs_error - threshold / 2),
    ).mean()


def minimize_huber_loss(
    features: np.ndarray, labels: np.ndarray, threshold: float
) -> float:
    design = with_intercept(features)
    residuals = labels
    for _ in range(3000):
        sqrt_weights = np.sqrt(threshold / np.maximum(np.abs(residuals), threshold))
        residuals = (
            labels
            - design
            @ np.linalg.lstsq(design * sqrt_weights[:, None], labels * sqrt_weights)[0]
        )
    return huber_loss(residuals, threshold)


def predict_logistic_probabilities(
    features: np.ndarray, labels: np.ndarray, test_features: np.ndarray
) -> np.ndarray:
    design = with_intercept(features)
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design
        weights += np.linalg.solve(hessian, design.T @ (labels - probabilities))
    return 1 / (1 + np.exp(-with_intercept(test_features) @ weights))
