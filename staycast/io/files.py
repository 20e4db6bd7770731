"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path matching a glob, or None. Hadoop sorts the matches, so only the last is fetched."""
    fs, hadoop_path = _resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def list_folder(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Map each entry name in a folder to whether it is a directory. Includes entries that Spark treats as hidden."""
    fs, hadoop_path = _resolve(spark, folder)
    return {
        status.getPath().getName(): status.isDirectory()
        for status in fs.listStatus(hadoop_path)
    }


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


class ManagedFolder:
    """A new, uniquely named folder under ``parent``. This library never deletes data outside managed folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._own_folder = _resolve(spark, self.path)
        self._file_system.mkdirs(self._own_folder)

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder, or only the given subfolder."""
        self._file_system.delete(self._own_folder.suffix(f"/{subfolder}"), True)


class TemporaryFolder(ManagedFolder):
    """A managed folder that is deleted when its ``with`` block exits, or otherwise when the application ends."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._file_system.deleteOnExit(self._own_folder)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *error) -> None:
        self.remove()
        self._file_system.cancelDeleteOnExit(self._own_folder)
