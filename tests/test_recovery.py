"""Test that jobs return the same rows when shuffle output and cached blocks are lost mid-run."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from lendlake.plans.predictions import random_forest_predictions
from lendlake.plans.training_sets import smote_rebalance
from tests.support import LARGE_SCALE_PLANS, session_settings, sorted_rows


class ExecutorLossSimulator:
    """Simulate executor loss by dropping each new shuffle's output and each cached RDD once."""

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark._jsc.sc()
        self._first_shuffle = self._context.newShuffleId()
        self.shuffles: set[int] = set()
        self.caches: set[int] = set()

    def strike(self) -> None:
        tracker = self._context.env().mapOutputTracker()
        shuffle_ids = set(
            map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
        )
        for shuffle_id in shuffle_ids - self.shuffles:
            if shuffle_id > self._first_shuffle and tracker.getNumAvailableOutputs(
                shuffle_id
            ):
                tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                self.shuffles.add(shuffle_id)
        for rdd_id in {
            info.id() for info in self._context.getRDDStorageInfo()
        } - self.caches:
            self._context.env().blockManager().master().removeRdd(rdd_id, False)
            self.caches.add(rdd_id)


@contextmanager
def suffering_losses(spark: SparkSession) -> Iterator[ExecutorLossSimulator]:
    simulator = ExecutorLossSimulator(spark)
    stop_event = threading.Event()

    def inject_faults() -> None:
        while not stop_event.wait(0.01):
            simulator.strike()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield simulator
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("job", [smote_rebalance, random_forest_predictions])
def test_executor_loss_does_not_change_results(spark, awkward_books, job):
    expected = sorted_rows(job(spark, awkward_books))
    with session_settings(spark, LARGE_SCALE_PLANS), suffering_losses(
        spark
    ) as simulator:
        assert sorted_rows(job(spark, awkward_books)) == expected
    assert len(simulator.shuffles) >= 10
