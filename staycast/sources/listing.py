"""List the files and deliveries in a data directory without opening any file.

Source files are stored directly in the data directory or in one subdirectory per delivery. Each is a plain file, or a
directory of the same name with consecutive ``part-`` files. Names may use Spark's ``folder=`` and ``file_name=``
partition syntax.

Spark's own listing would skip empty files and directories, and any delivery whose name starts with "_" or ".".
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

from staycast.io import files
from staycast.schema import SOURCE_FILES

log = logging.getLogger(__name__)

# Spark's placeholder for an empty partition value, and the markers its writers create alongside their output.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITER_MARKERS = ("_SUCCESS", "_temporary", "_spark_metadata")


class DeliveredFile(NamedTuple):
    """A file's delivery folder (empty at the root of the data directory), name and path."""

    folder: str
    file_name: str
    path: str


@dataclass(frozen=True)
class Listing:
    """A data directory's files and ``deliveries``: the folders that contain a source file or have no subfolders."""

    data_dir: str
    files: list[DeliveredFile] = field(default_factory=list)
    deliveries: set[str] = field(default_factory=set)

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Listing":
        """List ``data_dir`` recursively, with one file system request per directory."""
        if not files.exists(spark, data_dir):
            raise FileNotFoundError(f"There is no folder {data_dir}")
        listing, pending = cls(data_dir), [()]
        while pending:
            parts = pending.pop()
            folder = _decode_partition_value("/".join(parts), "folder=")
            path = "/".join([data_dir, *parts])
            n_pending = len(pending)
            dir_files = []
            for name, is_dir in files.list_folder(spark, path).items():
                if name in _WRITER_MARKERS:
                    continue
                if (
                    is_dir
                    and not name.startswith("file_name=")
                    and name not in SOURCE_FILES.values()
                ):
                    pending.append((*parts, name))
                else:
                    dir_files.append(
                        DeliveredFile(
                            folder,
                            _decode_partition_value(name, "file_name="),
                            f"{path}/{name}",
                        )
                    )
            listing.files.extend(dir_files)
            if (
                any(file.file_name in SOURCE_FILES.values() for file in dir_files)
                or parts
                and len(pending) == n_pending
            ):
                listing.deliveries.add(folder)
        if unrecognized := listing.strays():
            log.warning(
                "%d files have no source's name and will not load, such as %s/%s",
                len(unrecognized),
                *unrecognized[0],
            )
        return listing

    def source_paths(self, sources: Iterable[str] = SOURCE_FILES) -> list[str]:
        """Return the file paths of the given sources, glob-escaped for Spark's readers."""
        file_names = {SOURCE_FILES[source] for source in sources}
        return [
            files.escape_glob(file.path)
            for file in self.files
            if file.file_name in file_names
        ]

    def strays(self) -> list[tuple[str, str]]:
        """Return the folder and name of each unrecognized file, such as a misnamed or still compressed one."""
        return sorted(
            {
                file[:2]
                for file in self.files
                if file.file_name not in SOURCE_FILES.values()
            }
        )


def _decode_partition_value(name: str, prefix: str) -> str:
    if not name.startswith(prefix):
        return name
    return (
        "" if name == prefix + EMPTY_PARTITION else unquote(name.removeprefix(prefix))
    )
