"""A two-layer neural network for binary classification, with probabilities calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from tickerloom.llm.fitting import Adam, sigmoid

_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class TrainingConfig:
    hidden_units: int = 48
    steps: int = 1500
    batch_size: int = 128
    rate: float = 0.01
    weight_decay: float = 1e-3
    seed: int = 7


@dataclass(frozen=True)
class Network:
    """A binary classifier with one ReLU hidden layer. Inputs are standardised by ``centre`` and ``scale``."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.activations(features)[-1] / self.temperature)

    def activations(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardised inputs, hidden activations and uncalibrated logits."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    training: TrainingConfig = TrainingConfig(),
) -> Network:
    """Train the network and fit its temperature on a stratified holdout of every fifth row of each class.

    With no training rows, the network always predicts 0.5.
    """
    is_holdout = np.zeros(len(features), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    network = _train(features[~is_holdout], labels[~is_holdout], training)
    return replace(
        network,
        temperature=fit_temperature(
            network.activations(features[is_holdout])[-1], labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature between 1/20 and 20 that minimises log loss. Return 1 if either class is missing.

    Targets use Platt's label smoothing so that a perfectly separated sample does not lead to overconfidence.
    """
    num_positives = labels.sum()
    num_negatives = len(labels) - labels.sum()
    if not num_positives or not num_negatives:
        return 1.0
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    temperatures = np.geomspace(1 / 20, 20, 401)
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum() for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def _train(
    features: np.ndarray, labels: np.ndarray, training: TrainingConfig
) -> Network:
    rng = np.random.default_rng(training.seed)
    input_dim = features.shape[1]
    units = training.hidden_units
    parameters = [
        rng.normal(0, input_dim**-0.5, (input_dim, units)),
        np.zeros(units),
        np.zeros(units),
        np.zeros(1),
    ]
    if not len(features):
        return Network(np.zeros(input_dim), np.ones(input_dim), *parameters)
    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-4, *parameters)
    optimiser = Adam(parameters)
    for step in range(training.steps):
        batch_indices = rng.integers(len(features), size=training.batch_size)
        inputs, hidden, logits = network.activations(features[batch_indices])
        logit_grads = (sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
        hidden_grads = np.outer(logit_grads, network.output_weights) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_grads + training.weight_decay * network.hidden_weights,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + training.weight_decay * network.output_weights,
            logit_grads.sum(keepdims=True),
        ]
        optimiser.step(gradients, training.rate * (1 - step / training.steps))
    return network
