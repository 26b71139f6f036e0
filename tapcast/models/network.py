"""A small multilayer perceptron (MLP) regressor in NumPy. MLlib provides MLPs only for classification."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tapcast.models.stopping import EarlyStopping

# Adam's decay rates for the first and second moments (Kingma and Ba, 2015).
_DECAY_1, _DECAY_2 = 0.9, 0.999


class Network(NamedTuple):
    """A network of ReLU hidden layers and one linear output. All parameters are stored in one flat array."""

    sizes: np.ndarray
    parameters: np.ndarray

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return views of each layer's weights and biases."""
        shapes = [(n_in + 1, n_out) for n_in, n_out in pairwise(self.sizes.tolist())]
        blocks = np.split(
            self.parameters,
            np.cumsum([n_rows * n_columns for n_rows, n_columns in shapes]),
        )
        return [
            (block.reshape(shape)[:-1], block.reshape(shape)[-1])
            for block, shape in zip(blocks, shapes)
        ]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predict each row, using double precision so the result does not depend on other rows in the batch."""
        return _forward_pass(self.layers(), x.astype(float))[-1][:, 0]


class MLPRegressor(NamedTuple):
    """An MLP with `hidden` layer sizes, trained for at most `passes` epochs with early stopping."""

    hidden: Sequence[int]
    passes: int
    rate: float
    batch_size: int = 200
    weight_decay: float = 1e-4
    dropout: float = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> Network:
        """Minimise the squared error with Adam."""
        sizes = np.array([x.shape[1], *self.hidden, 1])
        initial_params = [
            rng.uniform(-1, 1, (a + 1) * b) * np.sqrt(6 / (a + b))
            for a, b in pairwise(sizes)
        ]
        parameters = np.concatenate(initial_params).astype(np.float32)
        gradient, moment_1, moment_2 = np.zeros((3, len(parameters)), np.float32)
        layers = Network(sizes, parameters).layers()
        layer_grads = Network(sizes, gradient).layers()
        y = y.astype(np.float32)[:, None]

        stopping = EarlyStopping(len(y), rng)
        best_params = parameters
        n_updates = 0
        for _ in range(self.passes):
            train_indices = rng.permutation(stopping.fitted)
            for batch in np.array_split(
                train_indices, 1 + len(train_indices) // self.batch_size
            ):
                *inputs, output = _forward_pass(
                    layers, x.take(batch, axis=0), self.dropout, rng
                )
                error = (output - y[batch]) / len(batch)
                for depth in reversed(range(len(layers))):
                    np.dot(inputs[depth].T, error, out=layer_grads[depth][0])
                    error.sum(axis=0, out=layer_grads[depth][1])
                    if depth:
                        error = np.dot(
                            error, layers[depth][0].T / (1 - self.dropout)
                        ) * (inputs[depth] > 0)
                gradient += self.weight_decay * parameters
                moment_1 += (1 - _DECAY_1) * (gradient - moment_1)
                moment_2 += (1 - _DECAY_2) * (gradient * gradient - moment_2)
                n_updates += 1
                step_size = (
                    self.rate
                    * (1 - _DECAY_2**n_updates) ** 0.5
                    / (1 - _DECAY_1**n_updates)
                )
                parameters -= step_size * moment_1 / (np.sqrt(moment_2) + 1e-8)
            if stopping.has_stalled(
                _forward_pass(layers, x[stopping.held_back])[-1] - y[stopping.held_back]
            ):
                break
            if stopping.best_step == stopping.step:
                best_params = parameters.copy()
        return Network(sizes, best_params)


def _forward_pass(
    layers: list[tuple],
    x: np.ndarray,
    dropout: float = 0.0,
    rng: np.random.Generator | None = None,
) -> list[np.ndarray]:
    activations = [x]
    for weights, biases in layers[:-1]:
        hidden = np.maximum(activations[-1] @ weights + biases, 0)
        if dropout:
            hidden *= (rng.random(hidden.shape, np.float32) >= dropout) / np.float32(
                1 - dropout
            )
        activations.append(hidden)
    weights, biases = layers[-1]
    return [*activations, activations[-1] @ weights + biases]
