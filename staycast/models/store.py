"""Checkpoint storage for named models, the best model and training progress."""

import io
import json
import logging
import re

import numpy as np
from pyspark.sql import SparkSession

from staycast.io import files
from staycast.io.scratch import scratch_folder
from staycast.io.versions import VersionStore
from staycast.models.ensembles import ENSEMBLES, Ensemble
from staycast.models.model import Checkpoint, LinearModel, Model, load_feature_ranges
from staycast.models.trainer import Epoch, Progress

log = logging.getLogger(__name__)

BEST = "best"
LINEAR = "linear"
TUNED = "tuned"
BY_STAY_LENGTH = "by_stay_length"
INTERVALS = "intervals"

Predictor = Model | LinearModel | Ensemble

_ENSEMBLE_FILE = "ensemble.json"


def open_checkpoint(
    spark: SparkSession, model_dir: str, name: str = BEST
) -> Checkpoint:
    """Load the checkpoint in ``model_dir``, or the named checkpoint if the directory is a :class:`ModelStore`."""
    return Checkpoint.load(spark, checkpoint_folder(spark, model_dir, name))


def open_predictor(spark: SparkSession, model_dir: str, name: str = BEST) -> Predictor:
    """Load any type of model using only its saved state, resolving the path as in :func:`open_checkpoint`."""
    path = checkpoint_folder(spark, model_dir, name)
    if files.exists(spark, f"{path}/{_ENSEMBLE_FILE}"):
        metadata = json.loads(files.read_bytes(spark, f"{path}/{_ENSEMBLE_FILE}"))
        parts = {
            part: Model.of_checkpoint(Checkpoint.load(spark, f"{path}/{part}"))
            for part in metadata.pop("parts")
        }
        return ENSEMBLES[metadata.pop("kind")](parts, **metadata)
    checkpoint = Checkpoint.load(spark, path)
    has_layers = any(
        not key.startswith(("linear/", "target/", "window/"))
        for key in checkpoint.tensors
    )
    is_linear = "linear/kernel" in checkpoint.tensors and (
        name == LINEAR or not has_layers
    )
    return (LinearModel if is_linear else Model).of_checkpoint(checkpoint)


def checkpoint_items(spark: SparkSession, model_dir: str) -> list[int]:
    """Return the item IDs of the checkpoint that :func:`open_checkpoint` would load, without reading its weights."""
    return load_feature_ranges(spark, checkpoint_folder(spark, model_dir)).items


def checkpoint_folder(spark: SparkSession, model_dir: str, name: str = BEST) -> str:
    """Resolve the path of a named model. For a standalone checkpoint, 'best' and 'linear' resolve to ``model_dir``."""
    if latest_path := ModelStore(spark, model_dir).versions(name).latest():
        return latest_path
    marker_paths = (
        f"{model_dir}/{filename}"
        for filename in ("checkpoint_features.parquet", _ENSEMBLE_FILE)
    )
    if name in (BEST, LINEAR) and any(
        files.exists(spark, path) for path in marker_paths
    ):
        return model_dir
    raise FileNotFoundError(f"No model named {name} in {model_dir}")


class ModelStore:
    """Versioned storage for models and training progress. An interrupted save leaves the previous version active."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch_folder(spark, "checkpoints")

    def versions(self, name: str) -> VersionStore:
        """Return the version store for the named model."""
        if not re.fullmatch(r"\w[\w.-]*", name):
            raise ValueError(
                f"A model's name has only letters, digits, dots, dashes and underscores, unlike {name!r}"
            )
        return VersionStore(self.spark, f"{self.folder}/models/{name}")

    def save(self, name: str, model: Predictor) -> None:
        """Save a model, replacing any existing model with the same name. Ensembles are replaced atomically."""
        with self.versions(name).create() as path:
            if isinstance(model, Ensemble):
                for part, submodel in model.parts.items():
                    submodel.checkpoint().save(self.spark, f"{path}/{part}")
                metadata = vars(model) | {
                    "kind": type(model).__name__,
                    "parts": list(model.parts),
                }
                files.write_bytes(
                    self.spark,
                    f"{path}/{_ENSEMBLE_FILE}",
                    json.dumps(metadata).encode(),
                )
            else:
                model.checkpoint().save(self.spark, path)

    def checkpoint(self, name: str, part: str | None = None) -> Checkpoint:
        """Load the latest checkpoint of a model, or of one ensemble member if ``part`` is given."""
        path = self.versions(name).latest()
        if path is None:
            raise FileNotFoundError(f"No model named {name} in {self.folder}")
        return Checkpoint.load(self.spark, f"{path}/{part}" if part else path)

    def load(self, name: str, part: str | None = None) -> Model:
        """Load a network model using only its saved state."""
        return Model.of_checkpoint(self.checkpoint(name, part))

    def best_or(self, fallback: Model) -> tuple[Model, bool]:
        """Return ``(best_model, True)`` if a best checkpoint exists, otherwise ``(fallback, False)``."""
        found = self.versions(BEST).latest() is not None
        log.info(
            "%s best checkpoint in %s",
            "Loading the" if found else "Keeping the current model: no",
            self.folder,
        )
        return (self.load(BEST) if found else fallback), found

    def save_progress(self, run_id: str, progress: Progress) -> None:
        """Save the progress of a training run."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(progress))
        with self._run(run_id).create(len(progress.history)) as path:
            files.write_bytes(self.spark, f"{path}/progress.npz", buffer.getvalue())

    def load_progress(self, run_id: str) -> Progress | None:
        """Load a run's progress as of its last fully saved epoch, or return ``None`` if there is none."""
        path = self._run(run_id).latest()
        if path is None:
            return None
        saved = np.load(
            io.BytesIO(files.read_bytes(self.spark, f"{path}/progress.npz"))
        )
        history = tuple(Epoch(*metrics) for metrics in saved["history"].tolist())
        return Progress(
            saved["state"],
            int(saved["updates"]),
            saved["best_weights"],
            history,
            float(saved["loss_to_beat"]),
        )

    def _run(self, run_id: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.folder}/runs/{run_id}")
