"""Forward and backward passes of the network layers for a single batch.

Calling a layer with its input and parameter tensors returns its output and a backward function that
maps the output gradient to the input and parameter gradients. The backward function can only be
called once, and the parameter gradients are only valid until another layer runs.

Sequences are indexed as (timestep, sample, feature). Between recurrent layers they are views of
batch-last arrays, so that each gate of a timestep is contiguous in memory.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

from staycast.models.buffers import Buffers, as_strips, multiply_strips

NORM_EPSILON = 0.001


@dataclass(frozen=True)
class TrainingStep:
    """Per-batch training context: the dropout RNG, the batch's weight in running statistics, and reusable buffers."""

    random: np.random.Generator
    moment_weight: float
    buffers: Buffers = field(default_factory=Buffers)


def _glorot(rng: np.random.Generator, fan_in: int, fan_out: int) -> np.ndarray:
    limit = np.sqrt(6 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, (fan_in, fan_out))


def _dropout_keep_mask(
    rng: np.random.Generator, count: int, dropout: float
) -> np.ndarray:
    """Compute ``rng.random(count, np.float32) >= dropout`` from raw 64-bit words, taking two draws per word."""
    # A previous draw may have left 32 bits buffered in the generator.
    head = rng.random(min(rng.bit_generator.state["has_uint32"], count), np.float32)
    raw_draws = rng.bit_generator.random_raw((count - len(head)) // 2).view(np.uint32)
    tail = rng.random(count - len(head) - len(raw_draws), np.float32)
    # Each float32 draw uses the upper 24 bits of a uint32.
    threshold = math.ceil(np.float32(dropout) * (1 << 24)) << 8
    return np.concatenate([head >= dropout, raw_draws >= threshold, tail >= dropout])


class Layer:
    """Base class for network layers."""

    def scorer(self, **tensors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a reusable inference function with fixed tensors. Each output is only valid until the next batch."""
        return lambda x: self(x, None, **tensors)[0]


@dataclass(frozen=True)
class Recurrent(Layer):
    """An LSTM with zero initial state. Its tensors hold blocks for the input, forget, cell and output gates.

    Set ``first`` on the first trainable layer to skip computing the input gradient.
    """

    name: str
    inputs: int
    units: int
    last_only: bool = False
    first: bool = field(default=False, repr=False)

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        gate_units = 4 * self.units
        return {
            "kernel": (self.inputs, gate_units),
            "recurrent_kernel": (self.units, gate_units),
            "bias": (gate_units,),
        }

    def fresh(self, rng: np.random.Generator) -> dict[str, np.ndarray]:
        orthogonal = np.linalg.qr(rng.standard_normal((4 * self.units, self.units)))[
            0
        ].T
        unit_forget_bias = np.repeat([0.0, 1.0, 0.0, 0.0], self.units)
        kernel = _glorot(rng, self.inputs, 4 * self.units)
        return {
            "kernel": kernel,
            "recurrent_kernel": orthogonal,
            "bias": unit_forget_bias,
        }

    def scorer(self, **tensors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        buffers = Buffers()
        strips = self._gate_weights(buffers, **tensors)
        return lambda x: self._output(
            self._unroll(x, strips, buffers, remember=False)[0]
        )

    def __call__(self, x, training, kernel, recurrent_kernel, bias):
        (steps, n_samples, inputs), units = x.shape, self.units
        buffers = training.buffers if training else Buffers()
        strips = self._gate_weights(buffers, kernel, recurrent_kernel, bias)
        step_inputs, cache = self._unroll(x, strips, buffers, remember=True)

        def backward(d_output):
            d_hidden, d_cell, d_prev_cell = buffers.take(
                "step", (3, units, n_samples), x.dtype
            )
            # Overwrite each gate with its gradient, since that memory has just been loaded into the CPU cache.
            d_steps = cache[:, :4].reshape(steps, -1, n_samples)
            d_input = (
                None
                if self.first
                else buffers.take(
                    f"{self.name}/d_input", (steps, inputs, n_samples), x.dtype
                )
            )
            kernel_strips = as_strips(kernel)
            recurrent_strips = as_strips(recurrent_kernel)
            d_hidden[:], d_cell[:] = (d_output.T if self.last_only else 0), 0
            one = np.array(1, x.dtype)
            for t in reversed(range(steps)):
                (
                    input_gate,
                    forget_gate,
                    candidate,
                    output_gate,
                    update,
                    retained,
                    cell_tanh,
                ) = cache[t]
                if not self.last_only:
                    d_hidden += d_output[t].T
                d_cell_tanh = np.multiply(d_hidden, output_gate, out=d_hidden)
                term = np.multiply(d_cell_tanh, cell_tanh, out=d_prev_cell)
                np.subtract(one, output_gate, out=output_gate)
                output_gate *= term
                term *= cell_tanh
                d_cell_tanh -= term
                d_cell += d_cell_tanh
                np.multiply(d_cell, forget_gate, out=d_prev_cell)
                candidate *= update
                np.subtract(input_gate, candidate, out=candidate)
                candidate *= d_cell
                for gate, gated_value in (input_gate, update), (forget_gate, retained):
                    np.subtract(one, gate, out=gate)
                    gate *= gated_value
                    gate *= d_cell
                d_cell, d_prev_cell = d_prev_cell, d_cell
                if not self.first:
                    multiply_strips(kernel_strips, d_steps[t], d_input[t])
                if t:
                    multiply_strips(recurrent_strips, d_steps[t], d_hidden)
            d_gates = buffers.copy("d_gates", d_steps.swapaxes(0, 1))
            flat_inputs = buffers.copy(
                "sources", step_inputs[:-1].swapaxes(0, 1)
            ).reshape(-1, steps * n_samples)
            d_stacked = buffers.take("stacked", (len(flat_inputs), 4 * units), x.dtype)
            np.matmul(
                flat_inputs, d_gates.reshape(-1, steps * n_samples).T, out=d_stacked
            )
            d_tensors = {"kernel": d_stacked[:inputs], "bias": d_stacked[inputs]}
            return None if self.first else d_input.mT, d_tensors | {
                "recurrent_kernel": d_stacked[-units:]
            }

        return self._output(step_inputs), backward

    def _gate_weights(
        self, buffers: Buffers, kernel, recurrent_kernel, bias
    ) -> np.ndarray:
        """Return the fused weight matrix, as strips, that maps [input, 1, previous hidden state] to the gates."""
        stacked = buffers.take(
            "stacked", (self.inputs + 1 + self.units, 4 * self.units), kernel.dtype
        )
        np.concatenate([kernel, bias[None], recurrent_kernel], out=stacked)
        # sigmoid(v) = tanh(v / 2) / 2 + 1 / 2, so one call to tanh activates all four gates.
        stacked *= np.array([0.5, 0.5, 1, 0.5], kernel.dtype).repeat(self.units)
        return buffers.copy("strips", as_strips(stacked.T).mT).mT

    def _unroll(
        self, x, strips: np.ndarray, buffers: Buffers, remember: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all timesteps and return their concatenated inputs and the cached gate activations and cell terms."""
        (steps, n_samples, inputs), units = x.shape, self.units
        step_inputs = buffers.take(
            f"{self.name}/joined", (steps + 1, inputs + 1 + units, n_samples), x.dtype
        )
        cache = buffers.take(
            f"{self.name}/remembered",
            (steps if remember else 1, 7, units, n_samples),
            x.dtype,
        )
        hidden = step_inputs[:, -units:]
        cell = buffers.take("step", (units, n_samples), x.dtype)
        step_inputs[:-1, :inputs], step_inputs[:, inputs], hidden[0], cell[:] = (
            x.mT,
            1,
            0,
            0,
        )
        half = np.array(0.5, x.dtype)
        for t in range(steps):
            cache_t = cache[t if remember else 0]
            gates, (
                input_gate,
                forget_gate,
                candidate,
                output_gate,
                update,
                retained,
                cell_tanh,
            ) = (cache_t[:4], cache_t)
            # Skip the recurrent weights on the first timestep, which has no previous hidden state.
            input_slice = slice(None if t else -units)
            multiply_strips(
                strips[:, :, input_slice], step_inputs[t, input_slice], gates
            )
            np.tanh(gates, out=gates)
            for sigmoid in gates[:2], output_gate:
                sigmoid *= half
                sigmoid += half
            np.multiply(forget_gate, cell, out=retained)
            np.multiply(input_gate, candidate, out=update)
            np.add(retained, update, out=cell)
            np.tanh(cell, out=cell_tanh)
            np.multiply(output_gate, cell_tanh, out=hidden[t + 1])
        return step_inputs, cache

    def _output(self, step_inputs: np.ndarray) -> np.ndarray:
        return step_inputs[-1 if self.last_only else slice(1, None), -self.units :].mT


@dataclass(frozen=True)
class Dense(Layer):
    """A fully connected layer with optional ReLU. The ``first`` trainable layer skips the input gradient."""

    name: str
    inputs: int
    units: int
    relu: bool = True
    first: bool = field(default=False, repr=False)

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        return {"kernel": (self.inputs, self.units), "bias": (self.units,)}

    def fresh(self, rng: np.random.Generator) -> dict[str, np.ndarray]:
        return {
            "kernel": _glorot(rng, self.inputs, self.units),
            "bias": np.zeros(self.units),
        }

    def __call__(self, x, training, kernel, bias):
        output = np.maximum(x @ kernel + bias, 0) if self.relu else x @ kernel + bias

        def backward(d_output):
            d_linear = d_output * (output > 0) if self.relu else d_output
            return None if self.first else d_linear @ kernel.T, {
                "kernel": x.T @ d_linear,
                "bias": d_linear.sum(0),
            }

        return output, backward


@dataclass(frozen=True)
class Normalise(Layer):
    """Batch normalisation followed by dropout. Training updates ``mean`` and ``variance`` in place."""

    name: str
    units: int
    dropout: float

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        return dict.fromkeys(("gamma", "beta", "mean", "variance"), (self.units,))

    def fresh(self, rng: np.random.Generator) -> dict[str, np.ndarray]:
        ones = np.ones(self.units)
        zeros = np.zeros(self.units)
        return {"gamma": ones, "beta": zeros, "mean": zeros, "variance": ones}

    def scorer(self, gamma, beta, mean, variance) -> Callable[[np.ndarray], np.ndarray]:
        """Return an inference function that normalises the previous layer's output in place."""
        scale = gamma / np.sqrt(variance + NORM_EPSILON)
        shift = beta - mean * scale
        return lambda x: np.add(np.multiply(x, scale, out=x), shift, out=x)

    def __call__(self, x, training, gamma, beta, mean, variance):
        if training is None:
            return self.scorer(gamma, beta, mean, variance)(x.copy()), None
        buffers = training.buffers
        n_samples = x.shape[-2]
        count = x.size // self.units

        def to_batch_last(values):
            return values.reshape(-1, n_samples, self.units).mT

        def repeat_per_sample(values):
            return values[:, None].repeat(n_samples, axis=1)

        centred = buffers.copy(f"{self.name}/centred", to_batch_last(x))
        batch_mean = centred.sum(0).sum(1) / count
        centred -= repeat_per_sample(batch_mean)
        batch_variance = np.vecdot(centred, centred).sum(0) / count
        mean += training.moment_weight * (batch_mean - mean)
        variance += training.moment_weight * (batch_variance - variance)
        std = np.sqrt(batch_variance + NORM_EPSILON)
        keep_prob = 1 - self.dropout
        scale = repeat_per_sample(gamma / (std * keep_prob))
        flat_mask = _dropout_keep_mask(training.random, x.size, self.dropout)
        keep_mask = buffers.take(f"{self.name}/kept", centred.shape, x.dtype)
        keep_mask[:] = np.ascontiguousarray(to_batch_last(flat_mask))
        output = np.multiply(
            centred,
            scale,
            out=buffers.take(f"{self.name}/output", centred.shape, x.dtype),
        )
        output += repeat_per_sample(beta / keep_prob)
        output *= keep_mask

        def backward(d_output):
            d_input = np.multiply(to_batch_last(d_output), keep_mask, out=keep_mask)
            d_sum = d_input.sum(0).sum(1)
            d_weighted = np.vecdot(d_input, centred).sum(0) / std
            d_input -= repeat_per_sample(d_sum / count)
            d_input -= np.multiply(
                centred, repeat_per_sample(d_weighted / (std * count)), out=centred
            )
            d_input *= scale
            return d_input.mT.reshape(x.shape), {
                "gamma": d_weighted / keep_prob,
                "beta": d_sum / keep_prob,
            }

        return output.mT.reshape(x.shape), backward


@dataclass(frozen=True)
class Standardise(Layer):
    """An input layer that standardises, clips and weights each feature, then flattens the window.

    A single outlier, such as a misplaced decimal point, compresses a min-max scaled feature into a narrow
    range. Scaling by a quantile range corrects this. Features that rarely change mostly identify the stay,
    which encourages overfitting, so they are downweighted. The tensors are fitted beforehand, not trained.
    """

    name: str
    units: int

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        return dict.fromkeys(("centre", "spread", "gain"), (self.units,))

    def fresh(self, rng: np.random.Generator) -> dict[str, np.ndarray]:
        return {
            "centre": np.zeros(self.units),
            "spread": np.ones(self.units),
            "gain": np.ones(self.units),
        }

    def __call__(self, x, training, centre, spread, gain):
        standardised = x.transpose(1, 0, 2) - centre
        standardised /= spread
        standardised.clip(-3, 3, out=standardised)
        standardised *= gain
        return standardised.reshape(len(standardised), -1), lambda d_output: (None, {})
