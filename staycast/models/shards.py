"""Hash-partition samples into shards that are cached on the executors for repeated passes."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from staycast.io.scratch import scratch_folder, write_table
from staycast.models.model import Model, predict_float64
from staycast.operators.datasets import Dataset
from staycast.operators.windows import windows_to_numpy
from staycast.schema import SAMPLE_KEY
from staycast.session import limit_arrow_batch_size

REPLICAS = 8
# Each round is a job that blocks the whole cluster, so larger datasets get more shards per round, not more rounds.
MAX_TURNS = 4
# A shard needs enough samples for a series of updates, but few enough for one task to sort in memory.
_MIN_SHARD_SAMPLES = 512
_MAX_SHARD_SAMPLES = 1 << 16
_PACK_SAMPLES = 2048
# Maximum number of partial sums received by any one task or collected to the driver.
_FAN_IN = 32
_PARTIAL_SUMS = "shard int, sums binary"

Sums = dict[object, np.ndarray]


class ShardBatch:
    """A batch of samples from one shard, exposing ``windows`` as a single array and other columns by name."""

    def __init__(self, shard: int, content: pa.Buffer, n_features: int):
        batch = pa.ipc.open_stream(content).read_next_batch()
        self.shard = shard
        self.windows = (
            batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1, n_features)
        )
        self.columns = batch.drop_columns("x")

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name].to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Shards:
    """Cached shards, stored as serialised Arrow batches to avoid converting rows on each pass.

    ``numbers`` lists the IDs of the shards in ``packs``, which average ``mean_size`` samples. Each shard is
    stored in order within a single partition.
    """

    packs: DataFrame
    numbers: range
    mean_size: float
    n_features: int
    columns: StructType
    is_turn: bool = False

    @property
    def spark(self) -> SparkSession:
        """The Spark session that owns the shards."""
        return self.packs.sparkSession

    def total(
        self,
        aggregate_fn: Callable[[Iterator[ShardBatch], int, object], Sums],
        shared: object,
    ) -> Sums:
        """Sum the results of ``aggregate_fn(shard_batches, shard, shared)`` by key across all non-empty shards.

        ``shared`` is broadcast, so it must be plain data of about the size of a model. Partial sums are
        tree-reduced in a fixed order, so the result is deterministic. Training rounds run frequently, so their
        sums are fully reduced on the executors and the driver receives only the total.
        """
        shard_ids = self.numbers
        n_features = self.n_features
        broadcast = self.spark.sparkContext.broadcast(shared)

        def aggregate_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, shard_batches in groupby(
                _deserialize_batches(batches, n_features), attrgetter("shard")
            ):
                shard = shard_ids.index(shard_id)
                yield _serialize_partial_sums(
                    shard, aggregate_fn(shard_batches, shard, broadcast.value)
                )

        partials_df, n_partials = self.packs.mapInArrow(
            aggregate_shards, _PARTIAL_SUMS
        ), len(shard_ids)
        while n_partials > (1 if self.is_turn else _FAN_IN):
            n_partials = math.ceil(n_partials / _FAN_IN)
            repartitioned_df = partials_df.repartitionById(
                n_partials, expr(f"shard div {_FAN_IN}").cast("int")
            )
            partials_df = repartitioned_df.sortWithinPartitions("shard").mapInArrow(
                _sum_partition, _PARTIAL_SUMS
            )
        try:
            return _merge_sums(row.sums for row in sorted(partials_df.collect()))
        finally:
            broadcast.destroy()

    def in_turns(self, replicas: int) -> list["Shards"]:
        """Split into at most :data:`MAX_TURNS` rounds, sized in multiples of ``replicas`` shards, without a shuffle."""
        size = _shards_per_round(len(self.numbers), replicas)
        if len(self.numbers) <= size:
            return [self]

        def select_round(shard_ids: range) -> Shards:
            round_df = self.packs.filter(
                col("shard").between(shard_ids[0], shard_ids[-1])
            )
            return replace(self, packs=round_df, numbers=shard_ids, is_turn=True)

        return [
            select_round(self.numbers[start : start + size])
            for start in range(0, len(self.numbers), size)
        ]

    def outputs(self, models: Mapping[str, Model]) -> DataFrame:
        """Score the samples into a scratch table, replacing ``x`` with one raw output column per named model."""
        n_features = self.n_features
        networks = {name: model.network for name, model in models.items()}
        weights = self.spark.sparkContext.broadcast(
            {name: model.weights for name, model in models.items()}
        )

        def score_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _deserialize_batches(batches, n_features):
                scored = batch.columns
                for name, network in networks.items():
                    scored = scored.append_column(
                        name,
                        predict_float64(network, weights.value[name], batch.windows),
                    )
                yield scored

        schema = StructType(
            [*self.columns, *(StructField(name, DoubleType()) for name in models)]
        )
        return write_table(
            self.packs.mapInArrow(score_shards, schema),
            f"{scratch_folder(self.spark, 'outputs')}/rows",
        )


def shard_count(
    n_samples: int,
    replicas: int = REPLICAS,
    shard_samples: int = _MAX_SHARD_SAMPLES,
    keep_separate: bool = False,
) -> int:
    """Return a shard count that gives each replica a whole number of shards, independent of cluster size.

    Shards hold up to about ``shard_samples`` samples. If that needs more than :data:`MAX_TURNS` rounds, small shards
    are merged up to a fixed size so that tasks pre-aggregate their results, unless ``keep_separate`` is set.
    """
    per_replica = math.ceil(n_samples / (replicas * shard_samples))
    if per_replica > MAX_TURNS:
        max_shard_size = (
            shard_samples if keep_separate else max(shard_samples, _MAX_SHARD_SAMPLES)
        )
        per_replica = MAX_TURNS * math.ceil(
            n_samples / (MAX_TURNS * replicas * max_shard_size)
        )
    return (
        replicas * per_replica
        if per_replica > 1
        else min(replicas, max(n_samples // _MIN_SHARD_SAMPLES, 1))
    )


def _shards_per_round(n_shards: int, replicas: int) -> int:
    return replicas * math.ceil(n_shards / (replicas * MAX_TURNS))


@contextmanager
def deal(
    dataset: Dataset, n_shards: int | None = None, replicas: int | None = None
) -> Iterator[Shards]:
    """Shuffle samples into shards and cache them for the duration of a ``with`` block.

    A hash of the sample key determines its shard and sort order. Each shard is therefore an unbiased sample
    regardless of skew in stay length, and a lost shard is recomputed deterministically.

    If ``replicas`` is given and training takes several rounds, each partition gets one shard from every round.
    A round launches a task for every partition, so this avoids idle tasks.
    """
    # Without this limit, every pass buffers an entire shard before sending any of it to Python.
    limit_arrow_batch_size(dataset.samples.sparkSession)
    n_shards = n_shards or shard_count(dataset.n_samples)
    key_hash = xxhash64(lit("shards"), *SAMPLE_KEY)
    shuffled_df = (
        dataset.packed(np.float32)
        .repartition(n_shards, key_hash)
        .sortWithinPartitions(key_hash, *SAMPLE_KEY)
    )
    batches_df = shuffled_df.mapInArrow(_pack, "shard bigint, pack binary")
    schema = shuffled_df.drop("x").schema
    if replicas and (round_size := _shards_per_round(n_shards, replicas)) < n_shards:
        indexed_df = batches_df.withColumn("pack_no", monotonically_increasing_id())
        repartitioned_df = indexed_df.repartitionById(
            round_size, (col("shard") % round_size).cast("int")
        )
        batches_df = repartitioned_df.sortWithinPartitions("pack_no").drop("pack_no")
    try:
        yield Shards(
            batches_df.persist(),
            range(n_shards),
            dataset.n_samples / n_shards,
            dataset.n_features,
            schema,
        )
    finally:
        batches_df.unpersist()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise samples into fixed-size Arrow IPC batches. Most values repeat, so they compress well."""
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for samples in _rebatch(batches):
        values = pa.array(windows_to_numpy(samples, np.float32).ravel())
        windows = pa.FixedSizeListArray.from_arrays(
            values, len(values) // samples.num_rows
        )
        batch = samples.drop_columns("x").append_column("x", windows)
        content = pa.BufferOutputStream()
        with pa.ipc.new_stream(content, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {
                "shard": [TaskContext.get().partitionId()],
                "pack": [content.getvalue().to_pybytes()],
            }
        )


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to a fixed size so that Spark's Arrow batch size setting cannot affect the model."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += batch.num_rows
        while n_buffered >= _PACK_SAMPLES:
            n_buffered -= _PACK_SAMPLES
            split_index = buffered[-1].num_rows - n_buffered
            yield pa.concat_batches([*buffered[:-1], buffered[-1][:split_index]])
            buffered = [buffered[-1][split_index:]]
    if n_buffered:
        yield pa.concat_batches(buffered)


def _deserialize_batches(
    batches: Iterator[pa.RecordBatch], n_features: int
) -> Iterator[ShardBatch]:
    for batch in batches:
        for shard, content in zip(
            batch["shard"].to_pylist(), batch["pack"], strict=True
        ):
            yield ShardBatch(shard, content.as_buffer(), n_features)


def _serialize_partial_sums(shard: int, sums: Sums) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": pa.array([shard], pa.int32()), "sums": [pickle.dumps(sums)]}
    )


def _sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's partial sums incrementally, since each is several times the size of a model."""
    if sums := _merge_sums(
        partial.as_buffer() for batch in batches for partial in batch["sums"]
    ):
        yield _serialize_partial_sums(TaskContext.get().partitionId(), sums)


def _merge_sums(partials: Iterable[bytes | pa.Buffer]) -> Sums:
    total = {}
    for partial in partials:
        for key, value in pickle.loads(partial).items():
            total[key] = total.get(key, 0) + value
    return total
