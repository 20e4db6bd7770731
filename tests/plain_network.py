"""Naive reference implementation of the recurrent network, evaluated one window and one time step at a time."""

import numpy as np


def reference_output(tensors: dict[str, np.ndarray], window) -> float:
    """Compute the network's output for one window in double precision."""

    def get_tensor(name):
        return tensors[name].astype(np.float64)

    def sigmoid(value):
        return 1 / (1 + np.exp(-np.clip(value, -700, 700)))

    def batch_norm(layer, value):
        names = "gamma", "beta", "mean", "variance"
        gamma, beta, mean, variance = (
            get_tensor(f"norm_{layer}/{name}") for name in names
        )
        return gamma * (value - mean) / np.sqrt(variance + 0.001) + beta

    sequence = [np.array(row, np.float64) for row in window]
    for layer in (1, 2, 3):
        kernel, recurrent, bias = (
            get_tensor(f"lstm_{layer}/{name}")
            for name in ("kernel", "recurrent_kernel", "bias")
        )
        hidden = cell = np.zeros(len(recurrent))
        for step, row in enumerate(sequence):
            input_gate, forget_gate, candidate, output_gate = np.split(
                row @ kernel + hidden @ recurrent + bias, 4
            )
            cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(
                candidate
            )
            hidden = sigmoid(output_gate) * np.tanh(cell)
            sequence[step] = batch_norm(layer, hidden)
    activations = sequence[-1]
    for layer in (4, 5):
        linear = activations @ get_tensor(f"dense_{layer}/kernel") + get_tensor(
            f"dense_{layer}/bias"
        )
        activations = batch_norm(layer, np.maximum(linear, 0))
    return (
        activations @ get_tensor("dense_6/kernel") + get_tensor("dense_6/bias")
    ).item()


def reference_hours(tensors: dict[str, np.ndarray], window) -> float:
    """Return the denormalised prediction for one window, in hours."""
    return (
        reference_output(tensors, window) * tensors["target/std"].item()
        + tensors["target/mean"].item()
    )


def rows_to_tensors(rows: list[dict]) -> dict[str, np.ndarray]:
    """Convert ``checkpoint_tensors`` rows to arrays keyed by tensor name."""
    return {
        row["tensor_name"]: np.array(row["weights"]).reshape(row["dims"])
        for row in rows
    }
