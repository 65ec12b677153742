"""Logistic regression for small, pre-aggregated datasets."""

from __future__ import annotations

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit maximum a posteriori (MAP) coefficients using Newton's method.

    ``targets`` must be between 0 and 1. ``prior`` is the mean of a unit-variance Gaussian prior on the coefficients.
    """

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + np.sum((coefficients - prior) ** 2) / 2
        )

    estimate = prior.astype(float)
    for _ in range(100):
        predicted = sigmoid(features @ estimate)
        gradient = features.T @ (weights * (predicted - targets)) + estimate - prior
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-10:
            break
        estimate = min(
            (estimate - step / 2**halvings for halvings in range(10)), key=loss
        )
    return estimate
