"""Run independent writes concurrently so the cluster is not idle while a small write is planned and committed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def in_background(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run ``action`` in a thread alongside the ``with`` block, wait for it on exit and propagate errors from either."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()
