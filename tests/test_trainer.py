"""Tests for sharding, early stopping, checkpointing and resuming training on a small edge-case dataset."""

import math
import pickle
import tracemalloc
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from staycast.errors import EmptyDatasetError
from staycast.io import files
from staycast.models import shards, trainer
from staycast.models.model import Model
from staycast.models.network import Network, huber_loss
from staycast.models.store import BEST, ModelStore
from staycast.models.trainer import Epoch, Learner, Progress, Settings, fit
from staycast.operators.datasets import standard_dataset
from staycast.sources.hospital import open_hospital

SHORT_RUN_SETTINGS = Settings(max_epochs=4, batch_size=16)


@pytest.fixture(scope="module")
def dataset(spark, odd_dir):
    base_dataset = standard_dataset(open_hospital(spark, odd_dir).series())
    return replace(base_dataset, samples=base_dataset.publish(None))


@pytest.fixture(scope="module")
def network(dataset):
    return Network.recurrent(dataset.window_length, dataset.n_features, units=4)


@pytest.mark.parametrize(
    "losses, patience, stop, best",
    [
        ([5, 4, 4, 4.5, 3], 2, 4, 2),
        ([5, 4, 4, 4.5, 3], 10, 5, 5),
        ([math.nan, 2, math.nan, 2, 1], 2, 4, 2),
    ],
)
def test_early_stopping_treats_ties_and_nan_as_no_improvement(
    losses, patience, stop, best
):
    progress = Progress(np.zeros((3, 1)), 0, np.zeros(1))
    while not progress.is_over(Settings(max_epochs=5, patience=patience)):
        epoch = len(progress.history) + 1
        progress = progress.after(
            np.full((3, 1), epoch), epoch, Epoch(0, 0, losses[epoch - 1], 0)
        )
    assert (
        len(progress.history),
        progress.best_epoch,
        progress.best_weights.item(),
    ) == (stop, best, best)


def test_tree_aggregation_sums_all_shards(dataset, monkeypatch):
    monkeypatch.setattr(shards, "_FAN_IN", 2)

    def summarise_shard(packs, shard_id, factor):
        return {
            "samples": factor * sum(len(pack.windows) for pack in packs),
            shard_id: 1,
        }

    with shards.deal(dataset, 7) as sharded:
        assert sharded.total(summarise_shard, 3) == {
            "samples": 3 * dataset.n_samples
        } | dict.fromkeys(range(7), 1)


def test_history_reports_metrics_for_end_of_epoch_weights(dataset, network):
    with shards.deal(dataset.with_split(), 3) as sharded:
        learners = {
            str(flag): Learner(network, "is_train", "is_test", remeasure=flag)
            for flag in (True, False)
        }
        run, running_metrics_run = fit(sharded, learners, SHORT_RUN_SETTINGS).values()
        outputs = sharded.outputs(
            {"output": Model.fitted(network, run.state[0], dataset)}
        ).toPandas()
    metrics = outputs.assign(
        loss=huber_loss(outputs.output, outputs.y_norm)[0],
        error=(outputs.output - outputs.y_norm).abs(),
    )
    expected = metrics.groupby("is_test")[["loss", "error"]].mean()
    assert len(run.history) == 4
    assert run.history[-1] == pytest.approx(np.ravel(expected), rel=1e-5)
    assert [epoch[2:] for epoch in running_metrics_run.history] == [
        epoch[2:] for epoch in run.history
    ]


def test_running_metrics_count_each_training_sample_once(dataset):
    network = Network.dense(dataset.window_length, dataset.n_features)
    learners = {
        str(flag): Learner(network, "is_train", remeasure=flag)
        for flag in (True, False)
    }
    with shards.deal(dataset.with_split(), 3) as sharded:
        reevaluated_run, running_metrics_run = fit(
            sharded, learners, replace(SHORT_RUN_SETTINGS, learning_rate=0)
        ).values()
    assert running_metrics_run.history[-1] == pytest.approx(
        reevaluated_run.history[-1], rel=1e-5
    )


def test_cache_eviction_does_not_change_training_history(spark, dataset, network):
    learners = {"only": Learner(network, "is_train", "is_test")}
    with shards.deal(dataset.with_split(), 3) as sharded:
        baseline = fit(sharded, learners, SHORT_RUN_SETTINGS)
        recomputed = fit(
            sharded,
            learners,
            SHORT_RUN_SETTINGS,
            after_epoch=lambda name, progress: spark.catalog.clearCache(),
        )
    assert recomputed["only"].history == baseline["only"].history


def test_model_store_overwrites_by_name_and_falls_back_when_empty(
    spark, dataset, network, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    older, newer = (
        Model.fitted(network, network.fresh_weights(seed), dataset) for seed in (1, 2)
    )
    model, found = store.best_or(older)
    assert model is older and not found
    store.save(BEST, older)
    store.save(BEST, newer)
    model, found = store.best_or(older)
    assert found
    assert (model.network, model.ranges, model.label_scale) == (
        newer.network,
        newer.ranges,
        newer.label_scale,
    )
    np.testing.assert_array_equal(model.weights, newer.weights)
    with pytest.raises(ValueError, match="name"):
        store.save("../elsewhere", older)
    with pytest.raises(FileNotFoundError):
        store.load("never_saved")


def test_fit_raises_when_learner_has_no_samples(dataset, network):
    with shards.deal(dataset.with_columns(never=lit(False))) as sharded, pytest.raises(
        EmptyDatasetError
    ):
        fit(sharded, {"idle": Learner(network, "never")}, SHORT_RUN_SETTINGS)


def test_multi_round_epoch_visits_each_sample_once_with_more_updates(dataset):
    learners = {
        "only": Learner(
            Network.dense(dataset.window_length, dataset.n_features),
            "is_train",
            "is_test",
        )
    }
    zero_lr_settings = replace(
        SHORT_RUN_SETTINGS, learning_rate=0, max_epochs=1, batch_size=1000
    )
    with shards.deal(dataset.with_split(), 6) as sharded:
        single_round, multi_round = (
            fit(sharded, learners, replace(zero_lr_settings, replicas=replicas))["only"]
            for replicas in (6, 2)
        )
    assert multi_round.history[0] == pytest.approx(single_round.history[0], rel=1e-5)
    assert (single_round.updates, multi_round.updates) == (1, 3)


def test_rounds_grow_with_shard_count_and_visit_each_sample_once(dataset):
    learners = {
        "only": Learner(
            Network.dense(dataset.window_length, dataset.n_features),
            "is_train",
            "is_test",
        )
    }
    zero_lr_settings = replace(
        SHORT_RUN_SETTINGS, learning_rate=0, max_epochs=1, batch_size=1000
    )
    with shards.deal(dataset.with_split(), 11) as sharded:
        single_round, multi_round = (
            fit(sharded, learners, replace(zero_lr_settings, replicas=replicas))["only"]
            for replicas in (11, 1)
        )
    assert multi_round.history[0] == pytest.approx(single_round.history[0], rel=1e-5)
    assert multi_round.updates == 4


def test_large_shard_is_split_across_replicas_to_respect_averaging_interval(
    dataset, monkeypatch
):
    def pack_small_batches(batches, original_pack=shards._pack):
        for batch in batches:
            for start in range(0, batch.num_rows, 10):
                yield from original_pack([batch[start : start + 10]])

    monkeypatch.setattr(shards, "_pack", pack_small_batches)
    learners = {
        "only": Learner(Network.dense(dataset.window_length, dataset.n_features), "all")
    }
    zero_lr_settings = replace(
        SHORT_RUN_SETTINGS, learning_rate=0, max_epochs=1, batch_size=10
    )
    with shards.deal(dataset.with_columns(all=lit(True)), 1) as sharded:
        single_replica, multi_replica = (
            fit(sharded, learners, replace(zero_lr_settings, average_every=interval))[
                "only"
            ]
            for interval in (10_000, 2)
        )
    assert multi_replica.history[0] == pytest.approx(
        single_replica.history[0], rel=1e-5
    )
    assert (single_replica.updates, multi_replica.updates) == (
        math.ceil(dataset.n_samples / 10),
        2,
    )


def test_adam_step_does_not_allocate_weight_sized_array():
    gradient = np.resize(np.float32([2, -3]), 100_000)
    expected = -0.001 * np.sign(gradient)
    replica = trainer._Replica(
        trainer._PassPlan(None, 1, False, True),
        Settings(),
        np.zeros((3, 100_000), np.float32),
        0,
    )
    tracemalloc.start()
    replica._adam(gradient)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < gradient.nbytes
    np.testing.assert_allclose(replica.state[0], expected, rtol=1e-5)


def test_driver_collects_one_aggregate_per_round(dataset, monkeypatch):
    dataframe_cls = type(dataset.samples)
    collected = []

    def spy_collect(df, original_collect=dataframe_cls.collect):
        collected.append(original_collect(df))
        return collected[-1]

    def count_samples(packs, shard_id, shared):
        return {"samples": sum(len(pack.windows) for pack in packs)}

    with shards.deal(dataset, 12) as sharded:
        monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
        assert (
            sum(
                round_shards.total(count_samples, None)["samples"]
                for round_shards in sharded.in_turns(1)
            )
            == dataset.n_samples
        )
    assert [len(rows) for rows in collected] == [1, 1, 1, 1]


@pytest.mark.parametrize("n_samples", [600_000, 5_000_000, 300_000_000])
def test_shard_size_is_bounded_for_large_datasets(n_samples):
    for n_shards in shards.shard_count(n_samples), Settings().shard_count(n_samples):
        assert n_samples / n_shards <= 65_536


def test_packed_samples_include_added_and_replaced_columns(dataset):
    transformed = dataset.with_columns(even=col("step") % 2 == 0).standardised_on(
        col("even")
    )
    assert sorted(transformed.packed().drop("x").collect()) == sorted(
        transformed.samples.drop("x").collect()
    )


def test_partitioning_by_round_avoids_idle_tasks_and_trains_same_model(dataset):
    learners = {
        "only": Learner(
            Network.dense(dataset.window_length, dataset.n_features),
            "is_train",
            "is_test",
        )
    }
    split_dataset = dataset.with_split()
    settings = replace(SHORT_RUN_SETTINGS, replicas=2, max_epochs=1)
    with shards.deal(split_dataset, 7) as default_shards:
        expected = fit(default_shards, learners, settings)["only"]
    with shards.deal(split_dataset, 7, settings.replicas) as aligned_shards:
        assert [
            round_shards.packs.rdd.getNumPartitions()
            for round_shards in aligned_shards.in_turns(settings.replicas)
        ] == [2, 2, 2, 2]
        actual = fit(aligned_shards, learners, settings)["only"]
    assert actual.history == expected.history
    np.testing.assert_array_equal(actual.state, expected.state)


@pytest.mark.parametrize("chosen, expected", [(None, "4194304"), ("1000", "1000")])
def test_sharding_limits_arrow_batch_size_unless_configured(
    spark, odd_dir, chosen, expected
):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if chosen:
        session.conf.set(config_key, chosen)
    with shards.deal(standard_dataset(open_hospital(session, odd_dir).series())):
        assert session.conf.get(config_key, None) == expected


class FakePack(dict):
    def __init__(self, windows):
        super().__init__(all=np.ones(len(windows), bool), y_norm=np.ones(len(windows)))
        self.windows = windows


def make_replica(network):
    plan = trainer._PassPlan(Learner(network, "all"), 0, False, True)
    return trainer._Replica(
        plan, Settings(), Progress.starting_at(network.fresh_weights(0)).state, 0
    )


def test_adam_moments_of_inactive_feature_flush_subnormals_to_zero():
    replica = make_replica(Network.dense(2, 2))
    replica.train(FakePack(np.ones((64, 2, 2), np.float32)))
    for _ in range(40):
        replica.train(FakePack(np.zeros((2048, 2, 2), np.float32)))
    moments = np.abs(replica.state[1:])
    assert moments[moments > 0].min() >= np.finfo(np.float32).smallest_normal


def test_short_window_network_copies_only_required_rows():
    replica = make_replica(Network.dense(2, 2))
    pack = FakePack(np.ones((64, 10_000, 2), np.float32))
    tracemalloc.start()
    replica.train(pack)
    trainer._evaluate_batch(replica.learner, replica.state[0], pack, "all")
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < pack.windows.nbytes / 10


def test_partial_sums_are_aggregated_incrementally(monkeypatch):
    monkeypatch.setattr(
        shards.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )
    state = np.ones(100_000)
    tracemalloc.start()
    (total,) = shards._sum_partition(
        shards._serialize_partial_sums(shard_id, {"state": state})
        for shard_id in range(32)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 8 * state.nbytes
    assert total["shard"].to_pylist() == [3]
    np.testing.assert_equal(
        pickle.loads(total["sums"][0].as_py()), {"state": 32 * state}
    )
    assert not list(shards._sum_partition(iter([])))


def test_early_stopping_does_not_train_extra_epoch(dataset, network, monkeypatch):
    train_flags = []

    def spy_one_pass(
        rounds, plans, states, settings, original_one_pass=trainer._one_pass
    ):
        train_flags.append(plans["only"].train)
        return original_one_pass(rounds, plans, states, settings)

    monkeypatch.setattr(trainer, "_one_pass", spy_one_pass)
    learners = {"only": Learner(network, "is_train", "is_test")}
    zero_loss_progress = {
        "only": Progress.starting_at(network.fresh_weights(0), loss_to_beat=0)
    }
    with shards.deal(dataset.with_split(), 2) as sharded:
        run = fit(
            sharded,
            learners,
            replace(SHORT_RUN_SETTINGS, patience=2),
            zero_loss_progress,
        )["only"]
    assert sum(train_flags) == len(run.history) == 2


def test_run_improving_at_patience_limit_matches_high_patience_run(dataset):
    learners = {
        "only": Learner(
            Network.dense(dataset.window_length, dataset.n_features), "is_train"
        )
    }
    with shards.deal(dataset.with_split(), 2) as sharded:
        low_patience, high_patience = (
            fit(sharded, learners, replace(SHORT_RUN_SETTINGS, patience=patience))[
                "only"
            ]
            for patience in (1, 10)
        )
    assert low_patience.history == high_patience.history
    np.testing.assert_array_equal(low_patience.state, high_patience.state)


def test_replica_weights_and_moments_are_cache_line_aligned():
    network = Network.recurrent(10, 48)
    state = make_replica(network).state
    np.testing.assert_array_equal(
        state, Progress.starting_at(network.fresh_weights(0)).state
    )
    assert [row.ctypes.data % 64 for row in state] == [0, 0, 0]
