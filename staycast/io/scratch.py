"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Concatenate
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from staycast.io.files import TemporaryFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def temporary_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Return a new, empty temporary directory that is deleted when its ``with`` block exits."""
    return TemporaryFolder(spark, shared_folder(spark), f"staycast-{purpose}")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return the path of a new, empty directory that is retained until the application exits.

    Use it for tables that a returned DataFrame may still read.
    """
    return temporary_folder(spark, purpose).path


def write_table(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Truncate lineage by computing ``rows`` once and writing them to a table that survives executor loss.

    The table is retained until the innermost :func:`scratch_scope` exits, or until the application exits if no
    scope is active.
    """
    return write_table(rows, _new_table_path(rows.sparkSession, purpose), compression)


def _new_table_path(spark: SparkSession, purpose: str) -> str:
    scope_dir = _scope.get()
    return (
        f"{scope_dir}/{purpose}-{uuid4().hex}"
        if scope_dir
        else f"{scratch_folder(spark, purpose)}/rows"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables materialized inside the ``with`` block when it exits."""
    with temporary_folder(spark, "scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    path = _new_table_path(spark, purpose)
    with scratch_scope(spark):
        return write_table(compute(), path)


def releases_scratch[**Options](
    job: Callable[Concatenate[SparkSession, Options], DataFrame],
):
    """Decorate a job to run in a :func:`scratch_scope`.

    Scratch tables are deleted when the job returns, so its result must read only tables that it has published.
    """

    @wraps(job)
    def wrapper(
        spark: SparkSession, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper
