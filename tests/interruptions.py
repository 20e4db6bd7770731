"""Fault injection that interrupts a job after a table's files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from staycast.io import files


@contextmanager
def stopped_before_finishing(folder: str) -> Iterator[None]:
    """Fail any ``_FINISHED`` marker write under a directory named ``folder`` and expect the block to raise."""
    original_write_bytes = files.write_bytes

    def fail_on_commit_marker(spark, path, content):
        if f"/{folder}/" in path and path.endswith("_FINISHED"):
            raise InterruptedError("stopped by the test")
        original_write_bytes(spark, path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "write_bytes", fail_on_commit_marker)
        yield
