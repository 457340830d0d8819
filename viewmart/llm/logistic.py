"""Logistic regression, fitted in memory on a bounded table and scored as a column expression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp

_MAX_NEWTON_ITERATIONS = 100


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior_mean: np.ndarray
) -> np.ndarray:
    """Fit MAP weights under a unit-variance Gaussian prior centered on ``prior_mean``.

    ``counts`` is the number of examples each row represents, and labels may be probabilities.
    A weight that the data does not constrain stays at its prior mean.
    """

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        log_loss = counts @ (np.logaddexp(0, margins) - labels * margins)
        return log_loss + (weights - prior_mean) @ (weights - prior_mean) / 2

    weights = prior_mean.astype(float)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probabilities = sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (probabilities - labels)) + weights - prior_mean
        )
        hessian = (
            features.T * (counts * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior_mean)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights


def logistic_score(features: Sequence[Column], weights: Sequence[float]) -> Column:
    margin = sum(
        feature * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )
    return 1 / (1 + exp(-margin))
