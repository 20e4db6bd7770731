"""Tests for network outputs against a reference implementation, and gradients against finite differences."""

import tracemalloc
from functools import partial

import numpy as np
import pytest

from staycast.models.layers import Normalise, TrainingStep
from staycast.models.network import Network, huber_loss, logistic_loss, quantile_loss
from tests.plain_network import reference_output


def test_recurrent_network_has_documented_parameter_count():
    network = Network.recurrent(10, 16)
    assert len(network.shapes) == 35
    assert len(network.fresh_weights(0)) == 512 * 16 + 254_977


def test_batched_predictions_match_reference():
    rng = np.random.default_rng(0)
    network = Network.recurrent(4, 3, units=6)
    weights = network.fresh_weights(0) + rng.uniform(
        0, 0.1, len(network.fresh_weights(0))
    )
    windows = rng.normal(size=(300, 4, 3))
    windows[0] *= 1e6
    expected = [
        reference_output(network.tensors(weights), window) for window in windows
    ]
    np.testing.assert_allclose(network.predict(weights, windows), expected, rtol=1e-10)


@pytest.mark.parametrize(
    "loss", [huber_loss, logistic_loss, partial(quantile_loss, 0.9)]
)
@pytest.mark.parametrize(
    "network",
    [
        Network.recurrent(3, 2, units=4),
        Network.recurrent(1, 2, units=2),
        Network.dense(3, 2),
    ],
)
def test_gradients_match_finite_differences(network, loss):
    rng = np.random.default_rng(1)
    weights = network.fresh_weights(1) + rng.uniform(
        0, 0.1, len(network.fresh_weights(1))
    )
    windows = rng.normal(size=(9, 3, 2))
    labels = rng.uniform(size=9)

    def loss_and_grad(params):
        seeded_step = TrainingStep(np.random.default_rng(2), moment_weight=1)
        gradient, outputs = network.gradient(
            params.copy(), windows, labels, loss, seeded_step
        )
        return loss(outputs, labels)[0].mean(), gradient

    for name in network.shapes:
        if name.startswith("input/"):
            continue
        direction = np.zeros_like(weights)
        network.tensors(direction)[name][:] = rng.normal(size=network.shapes[name])
        slope = (
            loss_and_grad(weights + 1e-7 * direction)[0]
            - loss_and_grad(weights - 1e-7 * direction)[0]
        ) / 2e-7
        assert loss_and_grad(weights)[1] @ direction == pytest.approx(
            slope, rel=1e-4, abs=1e-6
        ), name


def test_normalisation_applies_dropout_rate_and_tracks_moments():
    rng = np.random.default_rng(0)
    layer = Normalise("norm", 2, dropout=0.3)
    tensors = {name: tensor.copy() for name, tensor in layer.fresh(rng).items()}
    x = rng.normal(5, 2, (20_000, 2))
    output, _ = layer(x, TrainingStep(rng, moment_weight=1), **tensors)
    assert (output == 0).mean() == pytest.approx(0.3, abs=0.01)
    np.testing.assert_allclose(
        [tensors["mean"], tensors["variance"]], [x.mean(0), x.var(0)]
    )
    assert layer(x, None, **tensors)[0].std() == pytest.approx(1, abs=0.001)


def test_rejects_unknown_architecture():
    with pytest.raises(ValueError, match="'wide' is not a valid"):
        Network.named("wide", 10, 3)


def test_full_size_network_matches_reference_for_full_and_partial_batches():
    rng = np.random.default_rng(0)
    network = Network.recurrent(10, 5)
    weights = network.fresh_weights(0) + rng.uniform(
        0, 0.01, len(network.fresh_weights(0))
    )
    windows = rng.normal(size=(70, 10, 5))
    expected = [
        reference_output(network.tensors(weights), window) for window in windows
    ]
    np.testing.assert_allclose(network.predict(weights, windows), expected, rtol=1e-10)


def test_gradient_is_independent_of_previous_batches():
    rng = np.random.default_rng(0)
    network = Network.recurrent(4, 3, units=32)
    weights = network.fresh_weights(0)
    reused_step = TrainingStep(rng, moment_weight=1)
    for batch_size in (20, 64, 1, 7, 64):
        batch = rng.normal(size=(batch_size, 4, 3)), rng.normal(size=batch_size)
        steps = TrainingStep(np.random.default_rng(1), 1), TrainingStep(
            np.random.default_rng(1), 1, reused_step.buffers
        )
        np.testing.assert_equal(
            *(
                network.gradient(weights.copy(), *batch, huber_loss, step)
                for step in steps
            )
        )


def test_recurrent_gradient_reuses_buffers_across_batches():
    rng = np.random.default_rng(0)
    network = Network.recurrent(10, 16)
    weights = network.fresh_weights(0)
    step = TrainingStep(rng, moment_weight=1)
    batch = rng.random((64, 10, 16), np.float32), rng.random(64)
    network.gradient(weights, *batch, huber_loss, step)
    tracemalloc.start()
    network.gradient(weights, *batch, huber_loss, step)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * weights.nbytes


def test_recurrent_gradient_does_not_allocate_new_weight_sized_array():
    rng = np.random.default_rng(0)
    network = Network.recurrent(10, 16)
    weights = network.fresh_weights(0)
    step = TrainingStep(rng, moment_weight=1)
    batch = rng.random((64, 10, 16), np.float32), rng.random(64)
    network.gradient(weights, *batch, huber_loss, step)[0][:] = np.nan
    tracemalloc.start()
    gradient, _ = network.gradient(weights, *batch, huber_loss, step)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < weights.nbytes
    assert (
        np.isfinite(gradient).all()
        and not network.tensors(gradient)["norm_1/mean"].any()
    )


@pytest.mark.parametrize("dropout", [0, 0.2, 0.3])
def test_dropout_mask_matches_reference_rng_across_odd_and_even_batch_sizes(dropout):
    layer = Normalise("norm", 1, dropout)
    step = TrainingStep(np.random.default_rng(0), moment_weight=1)
    reference_rng = np.random.default_rng(0)
    for batch_size in (64, 1, 64, 7, 7, 1, 100_001, 2):
        output, _ = layer(np.zeros((batch_size, 1)), step, *np.ones((4, 1)))
        np.testing.assert_array_equal(
            output > 0, reference_rng.random((batch_size, 1), np.float32) >= dropout
        )
