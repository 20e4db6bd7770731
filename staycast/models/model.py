"""Fitted models, the scaling parameters needed for inference, and their checkpoint format.

A checkpoint is a directory with two Parquet tables: ``checkpoint_tensors``, with one row per named
tensor, and ``checkpoint_features``, with each input item's scaling range.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, flatten, lit, size, zip_with

from staycast.errors import CheckpointError, SizeLimitError
from staycast.functions.constants import constant_array
from staycast.io.small_tables import write_small_table
from staycast.models.network import LSTM_UNITS, MAX_WEIGHTS, Network, require_tensor
from staycast.operators.datasets import Dataset
from staycast.operators.scaling import FeatureRanges, LabelScale
from staycast.operators.windows import windows_to_numpy
from staycast.schema import TABLE_SCHEMAS, WINDOW_LENGTH, to_ddl
from staycast.session import run_concurrently
from staycast.sources.tables import read_table

TENSOR_SCHEMA = to_ddl(TABLE_SCHEMAS["checkpoint_tensors"])
# Floating-point error in a matmul depends on a row's position in its batch. Round so identical windows score equally.
_OUTPUT_DECIMALS = 12


def tensor_rows(tensors: Mapping[str, np.ndarray]) -> list[tuple]:
    """Convert named tensors to ``checkpoint_tensors`` rows."""
    return [
        (name, list(tensor.shape), tensor.astype(np.float32).ravel())
        for name, tensor in tensors.items()
    ]


def load_feature_ranges(spark: SparkSession, path: str) -> FeatureRanges:
    """Load the feature items and their scaling ranges from a checkpoint directory."""
    return FeatureRanges.of_table(read_table(spark, path, "checkpoint_features"))


def _load_tensors(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    tensors_df = read_table(spark, path, "checkpoint_tensors")
    if (tensors_df.agg(F.sum(size("weights") + 1)).first()[0] or 0) > MAX_WEIGHTS:
        raise SizeLimitError(
            f"The checkpoint in {path} has more than {MAX_WEIGHTS} weights"
        )
    tensors = {}
    for name, dims, weights in tensors_df.collect():
        if math.prod(dims) != len(weights):
            raise CheckpointError(
                f"Tensor {name} has {len(weights)} weights, which do not fill the shape {dims}"
            )
        tensors[name] = np.array(weights, np.float32).reshape(dims)
    return tensors


@dataclass(frozen=True)
class Checkpoint:
    """The tensors and feature ranges stored in a checkpoint directory."""

    tensors: Mapping[str, np.ndarray]
    ranges: FeatureRanges

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Checkpoint":
        """Read both checkpoint tables."""
        return cls(
            *run_concurrently(
                spark,
                lambda: _load_tensors(spark, path),
                lambda: load_feature_ranges(spark, path),
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write both checkpoint tables under ``path``. Neither table may already exist."""
        write_small_table(
            spark,
            tensor_rows(self.tensors),
            TENSOR_SCHEMA,
            f"{path}/checkpoint_tensors.parquet",
        )
        self.ranges.save(spark, f"{path}/checkpoint_features.parquet")

    @property
    def label_scale(self) -> LabelScale:
        """The saved label statistics."""
        return LabelScale(
            *(
                require_tensor(self.tensors, f"target/{name}", (1,)).item()
                for name in ("mean", "std")
            )
        )

    @property
    def window_length(self) -> int:
        """The saved window length, or the default if none was saved."""
        return (
            int(self.tensors["window/length"].item())
            if "window/length" in self.tensors
            else WINDOW_LENGTH
        )


def _label_tensors(scale: LabelScale) -> dict[str, np.ndarray]:
    return {
        "target/mean": np.array([scale.y_mean]),
        "target/std": np.array([scale.y_std]),
    }


@dataclass(frozen=True)
class Model:
    """A network with its weights and its feature and label scaling parameters."""

    network: Network
    weights: np.ndarray
    ranges: FeatureRanges
    label_scale: LabelScale

    @classmethod
    def fitted(cls, network: Network, weights: np.ndarray, dataset: Dataset) -> "Model":
        """Create a model, rounding label statistics to checkpoint precision so predictions match after a reload."""
        return cls(
            network,
            weights,
            dataset.ranges,
            LabelScale(*np.float32(astuple(dataset.label_scale)).tolist()),
        )

    @classmethod
    def of_checkpoint(cls, checkpoint: Checkpoint) -> "Model":
        """Restore a model, raising if a tensor is missing or its shape does not match the saved features."""
        tensors = checkpoint.tensors
        shape = (checkpoint.window_length, len(checkpoint.ranges.items))
        if "input/centre" in tensors:
            network = Network.dense(*shape)
        else:
            network = Network.recurrent(
                *shape, len(tensors.get("lstm_1/recurrent_kernel", ())) or LSTM_UNITS
            )
        return cls(
            network,
            network.weights_from(tensors),
            checkpoint.ranges,
            checkpoint.label_scale,
        )

    @property
    def window_length(self) -> int:
        """The number of timesteps per window."""
        return self.network.window_length

    def tensors(self) -> dict[str, np.ndarray]:
        """Return the weights and label statistics, keyed by tensor name."""
        return self.network.tensors(self.weights) | _label_tensors(self.label_scale)

    def checkpoint(self) -> Checkpoint:
        """Convert the model to a checkpoint."""
        return Checkpoint(
            self.tensors() | {"window/length": np.array([self.window_length])},
            self.ranges,
        )

    def score(self, windows_df: DataFrame) -> DataFrame:
        """Score each row, replacing the window column ``x`` with ``predicted_hours``."""
        scored_df = apply_networks(windows_df, {"output": self})
        return scored_df.withColumn(
            "predicted_hours", self.label_scale.to_hours(col("output"))
        ).drop("output")


def predict_float64(
    network: Network, weights: np.ndarray, windows: np.ndarray
) -> pa.Array:
    """Run inference in double precision, rounding so that identical windows produce identical outputs."""
    return pa.array(
        network.predict(weights.astype(np.float64), windows).round(_OUTPUT_DECIMALS)
    )


def apply_networks(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Replace the window column ``x`` with one raw output column per named model. Models must share their features."""
    networks = {name: model.network for name, model in models.items()}
    weights = df.sparkSession.sparkContext.broadcast(
        {name: model.weights for name, model in models.items()}
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = batch.drop_columns("x")
            windows = windows_to_numpy(batch)
            for name, network in networks.items():
                scored = scored.append_column(
                    name, predict_float64(network, weights.value[name], windows)
                )
            yield scored

    return df.mapInArrow(
        score_partition,
        df.drop("x").withColumns(dict.fromkeys(models, lit(0.0))).schema,
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per timestep and feature, plus a bias. Scoring runs entirely in the JVM."""

    kernel: np.ndarray
    bias: float
    ranges: FeatureRanges
    label_scale: LabelScale

    @classmethod
    def of_checkpoint(cls, checkpoint: Checkpoint) -> "LinearModel":
        """Restore the model, raising if its weights do not match the window shape."""
        shape = checkpoint.window_length, len(checkpoint.ranges.items)
        kernel = require_tensor(checkpoint.tensors, "linear/kernel", shape)
        bias = require_tensor(checkpoint.tensors, "linear/bias", (1,)).item()
        return cls(kernel, bias, checkpoint.ranges, checkpoint.label_scale)

    @property
    def window_length(self) -> int:
        """The number of timesteps per window."""
        return len(self.kernel)

    def checkpoint(self) -> Checkpoint:
        """Convert the model to a checkpoint."""
        tensors = {
            "linear/kernel": self.kernel,
            "linear/bias": np.array([self.bias]),
            "window/length": np.array([self.window_length]),
        }
        return Checkpoint(tensors | _label_tensors(self.label_scale), self.ranges)

    def output(self, x: Column) -> Column:
        """Return the prediction in standardised units for a column of windows."""
        weights = constant_array(self.kernel.ravel().tolist(), "double")
        terms = zip_with(flatten(x), weights, lambda value, weight: value * weight)
        return aggregate(terms, lit(self.bias), lambda acc, term: acc + term)

    def score(self, windows_df: DataFrame) -> DataFrame:
        """Score each row, replacing the window column ``x`` with ``predicted_hours``."""
        return windows_df.withColumn(
            "predicted_hours", self.label_scale.to_hours(self.output(col("x")))
        ).drop("x")
