"""A two-layer MLP for binary classification, with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

N_HIDDEN, N_STEPS, BATCH_ROWS = 32, 1500, 256
LEARNING_RATE = 0.005

# L2 regularisation acts as a Gaussian prior on the weights, so the penalty shrinks as the training set grows.
PRIOR_PRECISION = 20.0
TEMPERATURES = np.geomspace(0.25, 4, 81)


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of class 1."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of class 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(features: np.ndarray, labels: np.ndarray, seed: int) -> MLPClassifier:
    """Train the classifier with Adam. If either class is missing, the model predicts the smoothed class prior."""
    rng = np.random.default_rng(seed)
    n_rows, n_features = features.shape
    n_positive = labels.sum()
    weights = [
        rng.normal(0, n_features**-0.5, (n_features, N_HIDDEN)),
        np.zeros(N_HIDDEN),
        np.zeros(N_HIDDEN),
        np.log([(n_positive + 1) / (n_rows - n_positive + 1)]),
    ]
    if not 0 < n_positive < n_rows:
        return MLPClassifier(np.zeros(n_features), np.ones(n_features), *weights)

    mean = features.mean(axis=0, dtype=float)
    std = np.maximum(features.std(axis=0, dtype=float), 1e-3)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, N_STEPS + 1):
        batch_indices = rng.integers(n_rows, size=BATCH_ROWS)
        gradients = _compute_gradients(
            weights,
            (features[batch_indices] - mean) / std,
            labels[batch_indices],
            n_rows,
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / N_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return MLPClassifier(mean, std, *weights)


def calibrate_temperature(
    model: MLPClassifier, features: np.ndarray, labels: np.ndarray
) -> MLPClassifier:
    """Return ``model`` with the temperature that minimises log loss on the given held-out examples."""
    if len(np.unique(labels)) < 2:
        return model
    margins = model.logits(features) * (2 * labels - 1)
    losses = [
        np.logaddexp(0, -margins / temperature).mean() for temperature in TEMPERATURES
    ]
    return replace(model, temperature=float(TEMPERATURES[np.argmin(losses)]))


def _compute_gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray, n_rows: int
) -> list:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    output_errors = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(
        labels
    )
    hidden_errors = np.outer(output_errors, output_weights) * (hidden > 0)
    l2_penalty = PRIOR_PRECISION / max(n_rows, BATCH_ROWS)
    return [
        inputs.T @ hidden_errors + l2_penalty * hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ output_errors + l2_penalty * output_weights,
        output_errors.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
