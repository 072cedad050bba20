"""Log-odds helpers and an online learner for sparse logistic regression."""

from dataclasses import dataclass

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(n_positive: int, n_rows: int) -> float:
    """Return the log-odds of label 1, with a pseudocount of 0.5 per class to keep them finite."""
    return float(np.log((n_positive + 0.5) / (n_rows - n_positive + 0.5)))


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum(grad ** 2)))``."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1


class FtrlProximal:
    """Algorithm 1 of McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).

    A weight is exactly 0 until its accumulator ``z`` exceeds ``l1`` in magnitude, so the model is sparse.
    """

    def __init__(self, n_features: int, config: FtrlConfig):
        self._settings = config
        self._evidence = np.zeros(n_features)
        self._squared_gradients = np.zeros(n_features)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the current weights of the given features (all by default)."""
        config = self._settings
        z = self._evidence[features]
        inverse_rate = (
            config.beta + np.sqrt(self._squared_gradients[features])
        ) / config.alpha
        soft_thresholded = z - np.clip(z, -config.l1, config.l1)
        return -soft_thresholded / (inverse_rate + config.l2)

    def learn(
        self, features: np.ndarray, values: np.ndarray, offset: float, label: int
    ) -> None:
        """Update the model with one example, whose predicted log-odds are ``offset + weights @ values``."""
        weights = self.weights(features)
        old_grad_sq = self._squared_gradients[features]
        gradient = (sigmoid(offset + weights @ values) - label) * values
        new_grad_sq = old_grad_sq + gradient**2
        sigma = (np.sqrt(new_grad_sq) - np.sqrt(old_grad_sq)) / self._settings.alpha
        self._evidence[features] += gradient - sigma * weights
        self._squared_gradients[features] = new_grad_sq
