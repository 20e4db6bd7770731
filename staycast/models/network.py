"""Recurrent and dense network architectures and their loss functions."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import StrEnum

import numpy as np

from staycast.errors import CheckpointError, SizeLimitError
from staycast.models.layers import (
    Dense,
    Normalise,
    Recurrent,
    Standardise,
    TrainingStep,
)

LSTM_UNITS = 128
RECURRENT_DROPOUT, DENSE_DROPOUT = 0.3, 0.2

# Cap the model size because weights are broadcast to every executor.
MAX_WEIGHTS = 1 << 23

# Small enough for a batch's activations to fit in the CPU cache alongside a layer's weights.
_DENSE_SCORING_BATCH = 256
_RECURRENT_SCORING_BATCH = 64

# A loss function maps outputs and labels to the per-sample loss and its gradient with respect to the output.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Architecture(StrEnum):
    """Supported network architectures. Values can also be passed as plain strings."""

    RECURRENT = "recurrent"
    DENSE = "dense"


def huber_loss(output: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Huber loss (delta = 1) and its gradient."""
    error = output - label
    gradient = np.clip(error, -1, 1)
    return gradient * (error - gradient / 2), gradient


def logistic_loss(
    output: np.ndarray, label: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the binary cross-entropy and its gradient, given logits and 0/1 labels."""
    return (
        np.logaddexp(0, output) - label * output,
        (1 + np.tanh(output / 2)) / 2 - label,
    )


def quantile_loss(
    level: float, output: np.ndarray, label: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pinball loss and its gradient. The loss is minimised at the ``level`` quantile of the labels."""
    gradient = (output > label) - level
    return gradient * (output - label), gradient


@dataclass(frozen=True)
class Network:
    """A stack of layers that maps each window to a scalar. Weights are stored separately as one flat vector."""

    window_length: int
    layers: tuple

    def __post_init__(self):
        if sum(map(math.prod, self.shapes.values())) > MAX_WEIGHTS:
            raise SizeLimitError(
                f"The network would have more than {MAX_WEIGHTS} weights"
            )

    @classmethod
    def named(
        cls,
        architecture: str,
        window_length: int,
        n_features: int,
        lstm_units: int = LSTM_UNITS,
    ) -> "Network":
        """Build a network by architecture name, either 'recurrent' or 'dense'."""
        if Architecture(architecture) is Architecture.RECURRENT:
            return cls.recurrent(window_length, n_features, lstm_units)
        return cls.dense(window_length, n_features)

    @classmethod
    def recurrent(
        cls, window_length: int, n_features: int, units: int = LSTM_UNITS
    ) -> "Network":
        """Build three LSTM and two ReLU layers, each followed by batch norm and dropout, then a linear output unit."""
        layers = (
            Recurrent("lstm_1", n_features, units, first=True),
            Normalise("norm_1", units, RECURRENT_DROPOUT),
            Recurrent("lstm_2", units, units),
            Normalise("norm_2", units, RECURRENT_DROPOUT),
            Recurrent("lstm_3", units, units // 2, last_only=True),
            Normalise("norm_3", units // 2, RECURRENT_DROPOUT),
            Dense("dense_4", units // 2, 64),
            Normalise("norm_4", 64, DENSE_DROPOUT),
            Dense("dense_5", 64, 32),
            Normalise("norm_5", 32, DENSE_DROPOUT),
            Dense("dense_6", 32, 1, relu=False),
        )
        return cls(window_length, layers)

    @classmethod
    def dense(cls, window_length: int, n_features: int) -> "Network":
        """Build an MLP with two ReLU layers over the flattened window, at about 1% of the recurrent network's FLOPs."""
        layers = (
            Standardise("input", n_features),
            Dense("dense_1", window_length * n_features, 64, first=True),
            Dense("dense_2", 64, 32),
            Dense("dense_3", 32, 1, relu=False),
        )
        return cls(window_length, layers)

    @property
    def is_recurrent(self) -> bool:
        """Whether the network has recurrent layers, which need far more compute per weight."""
        return any(isinstance(layer, Recurrent) for layer in self.layers)

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Tensor shapes keyed by qualified name, in weight vector order."""
        return {
            f"{layer.name}/{name}": shape
            for layer in self.layers
            for name, shape in layer.shapes.items()
        }

    def fresh_weights(self, seed: int) -> np.ndarray:
        """Initialise a weight vector from the given seed."""
        rng = np.random.default_rng(seed)
        tensors = [
            tensor.ravel()
            for layer in self.layers
            for tensor in layer.fresh(rng).values()
        ]
        return np.concatenate(tensors, dtype=np.float32)

    def weights_from(self, tensors: Mapping[str, np.ndarray]) -> np.ndarray:
        """Flatten named tensors into a weight vector, validating the shape of each."""
        return np.concatenate(
            [
                require_tensor(tensors, name, shape).ravel()
                for name, shape in self.shapes.items()
            ]
        )

    def tensors(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Return tensor views into a weight vector, keyed by qualified name."""
        return {
            f"{layer.name}/{name}": view
            for layer, views in self._bound(weights)
            for name, view in views.items()
        }

    def predict(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Predict one value per window in the dtype of ``weights``, using only the last ``window_length`` timesteps."""
        scorers = [layer.scorer(**tensors) for layer, tensors in self._bound(weights)]
        batch_size = (
            _RECURRENT_SCORING_BATCH if self.is_recurrent else _DENSE_SCORING_BATCH
        )
        outputs = np.empty(len(windows), weights.dtype)
        for start in range(0, len(windows), batch_size):
            x = self._as_input(windows[start : start + batch_size], weights)
            for scorer in scorers:
                x = scorer(x)
            outputs[start : start + batch_size] = x[:, 0]
        return outputs

    def gradient(
        self,
        weights: np.ndarray,
        windows: np.ndarray,
        labels: np.ndarray,
        loss_fn: Loss,
        training: TrainingStep,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean batch loss with respect to the weights, and the forward pass outputs.

        The gradient is backed by the training buffers, so it is only valid until the next batch reuses them.
        """
        x = self._as_input(windows, weights)
        backward_fns = []
        for layer, tensors in self._bound(weights):
            x, backward = layer(x, training, **tensors)
            backward_fns.append(backward)
        d_output = (loss_fn(x[:, 0], labels)[1] / len(labels)).astype(weights.dtype)[
            :, None
        ]
        gradient = training.buffers.take("gradient", weights.shape, weights.dtype)
        for _, gradient_views in reversed(self._bound(gradient)):
            d_output, d_tensors = backward_fns.pop()(d_output)
            for name, view in gradient_views.items():
                view[:] = d_tensors.get(name, 0)
        return gradient, x[:, 0]

    def _as_input(self, windows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return (
            windows[:, -self.window_length :]
            .astype(weights.dtype, copy=False)
            .transpose(1, 0, 2)
        )

    def _bound(self, weights: np.ndarray) -> list[tuple]:
        """Pair each layer with views of its tensors in the weight vector."""
        layer_tensors, offset = [], 0
        for layer in self.layers:
            tensors = {}
            for name, shape in layer.shapes.items():
                tensors[name] = weights[offset : offset + math.prod(shape)].reshape(
                    shape
                )
                offset += math.prod(shape)
            layer_tensors.append((layer, tensors))
        return layer_tensors


def require_tensor(
    tensors: Mapping[str, np.ndarray], name: str, shape: tuple[int, ...]
) -> np.ndarray:
    """Return the named tensor, raising ``CheckpointError`` if it is missing or has the wrong shape."""
    if name not in tensors:
        raise CheckpointError(f"The checkpoint lacks the tensor {name}")
    if tensors[name].shape != shape:
        raise CheckpointError(
            f"Tensor {name} has shape {tensors[name].shape}, but {shape} is needed"
        )
    return tensors[name]
