"""Versioned job outputs with atomic commits.

Each write goes to a new subfolder and is committed by creating a marker file. A job that fails
partway through leaves the previous version readable and can safely be rerun. Nothing is
overwritten, and retention of versions from earlier runs is up to the folder's owner.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staycast.io import files
from staycast.io.scratch import scratch_folder, write_table

_MARKER = "_FINISHED"
_MARKER_GLOB = f"v[0-9]*-*/{_MARKER}"


class VersionStore:
    """Manages numbered versions in a folder, defaulting to a new scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = folder or scratch_folder(spark, "output")
        self._own: list[files.ManagedFolder] = []

    def finished(self) -> dict[int, str]:
        """Map each committed version number to its path, oldest first."""
        paths = (
            path.rpartition("/")[0]
            for path in files.glob(self.spark, f"{self.folder}/{_MARKER_GLOB}")
        )
        return {int(path.rpartition("/v")[2].partition("-")[0]): path for path in paths}

    def has(self, version: int) -> bool:
        """Check whether the given version has been committed."""
        return (
            files.last_glob_match(
                self.spark, f"{self.folder}/v{version:010d}-*/{_MARKER}"
            )
            is not None
        )

    def latest(self) -> str | None:
        """Return the path of the latest committed version, or None."""
        marker_path = files.last_glob_match(self.spark, f"{self.folder}/{_MARKER_GLOB}")
        return marker_path and marker_path.rpartition("/")[0]

    @contextmanager
    def create(self, version: int | None = None) -> Iterator[str]:
        """Yield the path of a new version and commit it if the block exits without an error."""
        if version is None:
            version = max(self.finished(), default=0) + 1
        version_folder = files.ManagedFolder(
            self.spark, self.folder, f"v{version:010d}"
        )
        yield version_folder.path
        files.write_bytes(self.spark, f"{version_folder.path}/{_MARKER}", b"")
        self._own.append(version_folder)

    def expire_own(self, keep: int) -> int:
        """Delete all but the latest ``keep`` versions created by this instance and return the number deleted."""
        expired, self._own = self._own[:-keep], self._own[-keep:]
        for version_folder in expired:
            version_folder.remove()
        return len(expired)


def publish(df: DataFrame, out_dir: str | None, table: str) -> DataFrame:
    """Write a table as a new version in ``out_dir`` and return a DataFrame that reads from it."""
    with VersionStore(df.sparkSession, out_dir).create() as path:
        return write_table(df, f"{path}/{table}")


def read_published(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read a table from the latest committed version in ``out_dir``."""
    path = VersionStore(spark, out_dir).latest()
    if path is None:
        raise FileNotFoundError(f"No finished result in {out_dir}")
    return spark.read.parquet(f"{path}/{table}")
