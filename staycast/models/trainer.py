"""Data-parallel training by model averaging.

Each replica runs Adam on its own samples from the same initial state, and the results are averaged, weighted by
sample count. An epoch covers all shards in a few such averaging rounds (turns), using as many replicas as needed.
Each round's Spark job also evaluates the previous epoch and can train any number of models at once.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from staycast.errors import EmptyDatasetError
from staycast.models.buffers import Buffers
from staycast.models.layers import TrainingStep
from staycast.models.network import Loss, Network, huber_loss
from staycast.models.shards import REPLICAS, ShardBatch, Shards, Sums, shard_count
from staycast.schema import MAX_EPOCHS, PATIENCE, SEED

log = logging.getLogger(__name__)

ADAM_BETA_1 = 0.9
ADAM_BETA_2 = 0.999
ADAM_EPSILON = 1e-7
NORM_MOMENTUM = 0.99
# A moment below this threshold is negligible relative to a weight, as is its square root relative to Adam's epsilon.
_FADED_MOMENT = 1e-30
# Chunk size that keeps the weights and their moments in the CPU cache throughout an update.
_UPDATED_AT_ONCE = 1 << 15

_EPOCH_MESSAGE = "Run %s, epoch %d: loss %.4f, mae %.4f, val_loss %.4f, val_mae %.4f"


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters. The model depends only on these and the data, not on the cluster.

    ``replicas`` model copies train in parallel and are averaged after at most about ``average_every`` batches each.
    More replicas use more executors and take fewer sequential steps. Extra replicas are added if there are too many
    samples to cover in :data:`~staycast.models.shards.MAX_TURNS` rounds.
    """

    max_epochs: int = MAX_EPOCHS
    patience: int = PATIENCE
    batch_size: int = 64
    learning_rate: float = 0.001
    seed: int = SEED
    replicas: int = REPLICAS
    average_every: int = 256

    def shard_count(self, n_samples: int, isolate_replicas: bool = False) -> int:
        """Return the number of shards for the samples. With ``isolate_replicas``, replicas never share a task."""
        return shard_count(
            n_samples,
            self.replicas,
            self.average_every * self.batch_size,
            isolate_replicas,
        )


@dataclass(frozen=True)
class Learner:
    """A model to fit, with the names of its label column and the boolean columns that select its samples.

    Without validation samples, the best epoch is selected by training loss. Training metrics are
    accumulated during the epoch, or recomputed after it if ``remeasure`` is set.
    """

    network: Network
    trains_on: str
    validates_on: str | None = None
    label: str = "y_norm"
    loss: Loss = huber_loss
    remeasure: bool = False


class Epoch(NamedTuple):
    """Mean loss and mean absolute error of an epoch on the training and validation samples."""

    loss: float
    mae: float
    val_loss: float
    val_mae: float


@dataclass(frozen=True)
class Progress:
    """Checkpoint for resuming a training run. ``state`` stacks the weights and Adam's two moments.

    ``loss_to_beat`` is the baseline validation loss of pretrained weights, which count as epoch 0.
    """

    state: np.ndarray
    updates: int
    best_weights: np.ndarray
    history: tuple[Epoch, ...] = ()
    loss_to_beat: float = math.inf

    @classmethod
    def starting_at(
        cls, weights: np.ndarray, loss_to_beat: float = math.inf
    ) -> "Progress":
        """Create the initial checkpoint from the given weights, with both moments set to zero."""
        return cls(
            np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)]),
            0,
            weights,
            (),
            loss_to_beat,
        )

    @property
    def best_epoch(self) -> int:
        """The earliest epoch with the lowest finite validation loss, or 0 if none improves on the baseline."""
        losses = [self.loss_to_beat, *(epoch.val_loss for epoch in self.history)]
        return min(
            ((loss, n) for n, loss in enumerate(losses) if math.isfinite(loss)),
            default=(math.inf, 0),
        )[1]

    @property
    def just_improved(self) -> bool:
        """Whether the latest epoch is the best so far."""
        return self.best_epoch == len(self.history)

    def is_over(self, settings: Settings) -> bool:
        """Return whether the run has reached the epoch limit or exhausted its early stopping patience."""
        epochs = len(self.history)
        return (
            epochs >= settings.max_epochs
            or epochs - self.best_epoch >= settings.patience
        )

    def may_end_next(self, settings: Settings) -> bool:
        """Return whether the run would stop after one more epoch without improvement."""
        epochs = len(self.history) + 1
        return (
            epochs >= settings.max_epochs
            or epochs - self.best_epoch >= settings.patience
        )

    def after(self, state: np.ndarray, updates: int, epoch: Epoch) -> "Progress":
        """Return the checkpoint advanced by one epoch, updating the best weights if it improved."""
        updated = replace(
            self, state=state, updates=updates, history=(*self.history, epoch)
        )
        return (
            replace(updated, best_weights=state[0])
            if updated.just_improved
            else updated
        )


@dataclass(frozen=True)
class _PassPlan:
    """Whether a pass evaluates a learner, trains it or both. ``updates`` counts its optimiser steps so far."""

    learner: Learner
    updates: int
    measure: bool
    train: bool


def fit(
    shards: Shards,
    learners: Mapping[str, Learner],
    settings: Settings,
    resume: Mapping[str, Progress] | None = None,
    after_epoch: Callable[[str, Progress], None] | None = None,
) -> dict[str, Progress]:
    """Train all learners to completion, from newly initialised weights or their checkpoints in ``resume``."""
    runs = {
        name: Progress.starting_at(learner.network.fresh_weights(settings.seed))
        for name, learner in learners.items()
    }
    runs |= resume or {}
    states = {
        name: run.state for name, run in runs.items() if not run.is_over(settings)
    }
    plans = {
        name: _PassPlan(learners[name], runs[name].updates, measure=False, train=True)
        for name in states
    }
    sums = {}
    turns = shards.in_turns(settings.replicas)
    while plans:
        previous_sums, (sums, trained_states, updates) = sums, _one_pass(
            turns, plans, states, settings
        )
        for name, plan in list(plans.items()):
            if plan.measure:
                train = (
                    sums[name, "remeasured"]
                    if plan.learner.remeasure
                    else previous_sums[name, "running"]
                )
                runs[name] = runs[name].after(
                    states[name],
                    plan.updates,
                    _epoch_metrics(train, sums[name, "validation"]),
                )
                log.info(
                    _EPOCH_MESSAGE,
                    name,
                    len(runs[name].history),
                    *runs[name].history[-1],
                )
                if after_epoch:
                    after_epoch(name, runs[name])
            if runs[name].is_over(settings):
                del plans[name], states[name]
            elif not plan.train:
                plans[name] = replace(plan, measure=False, train=True)
            elif not sums[name, "running"][0]:
                raise EmptyDatasetError(f"No sample is left to train {name} on")
            else:
                # If this epoch may be the last, run an evaluation-only pass to avoid training an unneeded epoch.
                train_next = not runs[name].may_end_next(settings)
                states[name], plans[name] = trained_states[name], _PassPlan(
                    plan.learner, updates[name], True, train_next
                )
    return runs


def measure(shards: Shards, learner: Learner, weights: np.ndarray) -> Epoch:
    """Evaluate the given weights on the learner's training and validation samples."""
    plans = {
        "": _PassPlan(
            replace(learner, remeasure=True), updates=0, measure=True, train=False
        )
    }
    sums, _, _ = _one_pass([shards], plans, {"": weights[None]}, Settings())
    return _epoch_metrics(sums["", "remeasured"], sums["", "validation"])


def _one_pass(
    turns: Sequence[Shards],
    orders: Mapping[str, _PassPlan],
    states: Mapping[str, np.ndarray],
    settings: Settings,
) -> tuple[Sums, dict[str, np.ndarray], dict[str, int]]:
    """Process all shards once and return the metric totals and each learner's final state and update count."""
    eval_weights = {
        name: states[name][0] for name, plan in orders.items() if plan.measure
    }
    states, orders = {
        name: states[name] for name, plan in orders.items() if plan.train
    }, dict(orders)
    metrics = {
        (name, kind): np.zeros(3)
        for name in orders
        for kind in ("running", "remeasured", "validation")
    }
    for turn in turns:
        per_shard = math.ceil(
            turn.mean_size / (settings.average_every * settings.batch_size)
        )
        sums = turn.total(
            partial(_process_shard, orders, settings, per_shard, len(turn.numbers)),
            (eval_weights, states),
        )
        metrics = {key: total + sums.get(key, 0) for key, total in metrics.items()}
        for name in states:
            if n_samples := int(sums.get((name, "running"), [0])[0]):
                states[name] = sums[name, "state"] / n_samples
                orders[name] = replace(
                    orders[name], updates=math.ceil(sums[name, "updates"] / n_samples)
                )
    return metrics, states, {name: plan.updates for name, plan in orders.items()}


def _metric_totals(loss: Loss, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the sample count, total loss and total absolute error."""
    return np.array(
        [len(labels), loss(outputs, labels)[0].sum(), np.abs(outputs - labels).sum()]
    )


def _epoch_metrics(train: np.ndarray, validation: np.ndarray) -> Epoch:
    validation = validation if validation[0] else train
    return Epoch(
        *(train[1:] / train[0]).tolist(), *(validation[1:] / validation[0]).tolist()
    )


def _process_shard(
    orders: Mapping[str, _PassPlan],
    settings: Settings,
    per_shard: int,
    n_shards: int,
    packs: Iterator[ShardBatch],
    shard: int,
    shared: tuple[dict, dict],
) -> Sums:
    """Stream a shard once, evaluating the weights from the start of the pass and training replicas of each state.

    The shard's batches are assigned round-robin to ``per_shard`` replicas.
    """
    eval_weights, states = shared
    sums = {
        (name, kind): np.zeros(3)
        for name in orders
        for kind in ("running", "remeasured", "validation")
    }
    replicas = {}
    for pack_index, pack in enumerate(packs):
        replica_id = shard + pack_index % per_shard * n_shards
        for name, plan in orders.items():
            learner = plan.learner
            weights = eval_weights.get(name)
            if plan.measure and learner.validates_on:
                sums[name, "validation"] += _evaluate_batch(
                    learner, weights, pack, learner.validates_on
                )
            if plan.measure and learner.remeasure:
                sums[name, "remeasured"] += _evaluate_batch(
                    learner, weights, pack, learner.trains_on
                )
            if plan.train:
                if (name, replica_id) not in replicas:
                    replicas[name, replica_id] = _Replica(
                        plan, settings, states[name], replica_id
                    )
                replicas[name, replica_id].train(pack)
    for (name, _), replica in replicas.items():
        n_samples = int(replica.running[0])
        sums[name, "running"] += replica.running
        sums[name, "state"] = sums.get((name, "state"), 0) + replica.state * n_samples
        sums[name, "updates"] = (
            sums.get((name, "updates"), 0) + replica.updates * n_samples
        )
    return sums


def _evaluate_batch(
    learner: Learner, weights: np.ndarray, pack: ShardBatch, mask_column: str
) -> np.ndarray:
    mask = pack[mask_column]
    outputs = learner.network.predict(
        weights, pack.windows[mask, -learner.network.window_length :]
    )
    return _metric_totals(learner.loss, outputs, pack[learner.label][mask])


class _Replica:
    """A model copy that trains independently for one averaging round."""

    def __init__(
        self, plan: _PassPlan, settings: Settings, state: np.ndarray, replica_id: int
    ):
        self.learner = plan.learner
        self.settings = settings
        self._buffers = Buffers()
        self.state = self._buffers.copy_rows("state", state)
        self.updates = plan.updates
        self.running = np.zeros(3)
        self._change = self._buffers.take("change", (_UPDATED_AT_ONCE,), state.dtype)
        self._random = np.random.default_rng([settings.seed, plan.updates, replica_id])

    def train(self, pack: ShardBatch) -> None:
        """Shuffle the training samples in ``pack`` and take one optimiser step per mini-batch."""
        network = self.learner.network
        loss = self.learner.loss
        batch_size = self.settings.batch_size
        windows = pack.windows[:, -network.window_length :]
        labels = pack[self.learner.label]
        train_indices = self._random.permutation(
            np.flatnonzero(pack[self.learner.trains_on])
        )
        for start in range(0, len(train_indices), batch_size):
            batch = train_indices[start : start + batch_size]
            self.updates += 1
            # Running moments reset each round so that a short epoch is not evaluated with stale statistics.
            moment_weight = max(
                len(batch) / (len(batch) + int(self.running[0])), 1 - NORM_MOMENTUM
            )
            step = TrainingStep(self._random, moment_weight, self._buffers)
            gradient, outputs = network.gradient(
                self.state[0], windows[batch], labels[batch], loss, step
            )
            self.running += _metric_totals(loss, outputs, labels[batch])
            self._adam(gradient)
        # Flush tiny moments to zero: without a gradient they decay and stick at subnormal values, which are slow on CPUs.
        moments = self.state[1:]
        moments *= np.abs(moments) >= _FADED_MOMENT

    def _adam(self, gradient: np.ndarray) -> None:
        """Apply an Adam update in place, overwriting ``gradient`` because allocation costs more than the arithmetic."""
        bias_correction = math.sqrt(1 - ADAM_BETA_2**self.updates) / (
            1 - ADAM_BETA_1**self.updates
        )
        for start in range(0, len(gradient), _UPDATED_AT_ONCE):
            chunk = slice(start, start + _UPDATED_AT_ONCE)
            (weights, first_moment, second_moment), grad = (
                self.state[:, chunk],
                gradient[chunk],
            )
            delta = np.subtract(grad, first_moment, out=self._change[: len(grad)])
            delta *= 1 - ADAM_BETA_1
            first_moment += delta
            grad *= grad
            grad -= second_moment
            grad *= 1 - ADAM_BETA_2
            second_moment += grad
            denominator = np.sqrt(second_moment, out=grad)
            denominator += ADAM_EPSILON
            np.multiply(
                first_moment, self.settings.learning_rate * bias_correction, out=delta
            )
            delta /= denominator
            weights -= delta
