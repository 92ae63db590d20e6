"""Limit job concurrency based on the executor memory available for caching."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import SparkSession


def eviction_safe_cache_bytes(spark: SparkSession) -> int:
    """Return how many bytes the executors can cache without eviction by sorts or joins."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    memory_sizes = sorted(executor.totalOnHeapStorageMemory() for executor in executors)
    # The list includes the driver but does not identify it. Exclude the largest entry to be safe.
    heap_bytes = sum(memory_sizes[:-1] or memory_sizes)
    return int(
        heap_bytes * float(spark.conf.get("spark.memory.storageFraction", "0.5"))
    )


class CacheBudget:
    """Track the cache memory reserved by running jobs, in bytes."""

    def __init__(self) -> None:
        self._claimed = 0
        self._freed = Condition()

    @contextmanager
    def claim(self, size: int, capacity: int) -> Iterator[None]:
        """Reserve `size` bytes, blocking until they fit in `capacity`. Oversized jobs run alone."""
        with self._freed:
            self._freed.wait_for(
                lambda: not self._claimed or self._claimed + size <= capacity
            )
            self._claimed += size
        try:
            yield
        finally:
            with self._freed:
                self._claimed -= size
                self._freed.notify_all()
