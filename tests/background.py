"""Run small jobs concurrently, since a single job leaves most cores idle."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def in_background(
    jobs: Mapping[object, Callable[[], DataFrame]],
) -> Iterator[dict[object, Future]]:
    """Submit the jobs in order and yield a dict mapping each key to a future for its Arrow table."""
    pool = ThreadPoolExecutor(5)
    try:
        yield {
            key: pool.submit(lambda job=job: job().toArrow())
            for key, job in jobs.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)
