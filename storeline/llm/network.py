"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_STEPS, _BATCH_ROWS = 3000, 128
_LEARNING_RATE, _WEIGHT_DECAY = 3e-3, 2e-3
_CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class Network:
    """A classifier with feature standardisation, one ReLU hidden layer and a sigmoid output."""

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class for each row."""
        hidden = (
            features - self.mean
        ) / self.scale @ self.hidden_weights + self.hidden_bias
        return np.maximum(hidden, 0) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def train_network(
    features: np.ndarray, labels: np.ndarray, hidden_size: int, seed: int
) -> Network:
    """Train the weights with Adam, then fit the temperature on a held-out calibration set.

    With no training data, the network always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, hidden_size))
    params = [hidden_weights, np.zeros(hidden_size), np.zeros(hidden_size), np.zeros(1)]
    if not len(labels):
        return Network(np.zeros(num_features), np.ones(num_features), *params)
    indices = rng.permutation(len(labels))
    holdout_idx, train_idx = np.split(
        indices, [int(len(indices) * _CALIBRATION_FRACTION)]
    )
    mean = features[train_idx].mean(axis=0)
    scale = features[train_idx].std(axis=0) + 1e-6
    _run_adam(params, (features[train_idx] - mean) / scale, labels[train_idx], rng)
    network = Network(mean, scale, *params)
    temperature = fit_temperature(
        network.logits(features[holdout_idx]), labels[holdout_idx]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes log loss. Return 1 for empty input.

    Labels are smoothed as in Platt scaling, so that a perfect fit doesn't cause overconfidence.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.05, 20, 241), key=log_loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _run_adam(
    params: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    hidden_weights, hidden_bias, output_weights, output_bias = params
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, _STEPS + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden = np.maximum(inputs[batch_idx] @ hidden_weights + hidden_bias, 0)
        error = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_idx]
        ) / _BATCH_ROWS
        hidden_error = np.outer(error, output_weights) * (hidden > 0)
        gradients = [
            inputs[batch_idx].T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * output_weights,
            error.sum(keepdims=True),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            params, gradients, moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
