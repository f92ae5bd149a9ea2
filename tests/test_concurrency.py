"""Tests for concurrent step execution and thread-safe cached properties."""

import time
from functools import partial
from threading import Barrier, get_ident

import pytest

from aerotally.concurrency import computed_once, run_concurrently
from aerotally.plans.dashboard.catalog import SEARCHED_ORIGINS, TRIP_TYPE_SPLIT
from aerotally.plans.dashboard.refresh import dashboard_json_export
from aerotally.sinks.folder import OutputFolder

TIMEOUT_SECONDS = 60


class SlowComputation:
    def __init__(self, divisor: int):
        self.divisor, self.calls = divisor, 0

    @computed_once
    def value(self) -> float:
        self.calls += 1
        time.sleep(0.2)
        return 6 / self.divisor


class DoubledComputation(SlowComputation):
    @computed_once
    def value(self) -> float:
        base_value = super().value
        time.sleep(0.2)
        return 2 * base_value


def test_results_preserve_step_order(spark):
    def sleep_and_return(seconds: float) -> float:
        time.sleep(seconds)
        return seconds

    assert run_concurrently(
        spark, [partial(sleep_and_return, 0.2), partial(sleep_and_return, 0)]
    ) == [0.2, 0]
    assert run_concurrently(spark, []) == []


def test_steps_inherit_local_properties_from_caller(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        assert run_concurrently(spark, [partial(sc.getLocalProperty, "owner")]) == [
            "nightly"
        ]
    finally:
        sc.setLocalProperty("owner", None)


def test_error_is_raised_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(SlowComputation(2).value)]
        )
    assert results == [3]


def test_overridden_property_is_computed_once_across_steps(spark):
    computation = DoubledComputation(2)
    assert run_concurrently(spark, [lambda: computation.value] * 8) == [6] * 8
    assert computation.calls == 1
    assert DoubledComputation(3).value == 4


def test_failed_computation_is_not_retried(spark):
    computation = SlowComputation(0)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: computation.value] * 8)
    assert computation.calls == 1


def test_legs_and_search_demand_are_staged_concurrently(spark, empty, monkeypatch):
    barrier = Barrier(2, timeout=TIMEOUT_SECONDS)
    original_write = OutputFolder.write

    def write_after_barrier(folder, name, rows):
        barrier.wait()
        return original_write(folder, name, rows)

    monkeypatch.setattr(OutputFolder, "write", write_after_barrier)
    keys = [TRIP_TYPE_SPLIT.key, SEARCHED_ORIGINS.key]
    assert dashboard_json_export(spark, empty, keys=keys).count() == 2


def test_respects_concurrency_limit(spark):
    barrier = Barrier(2, timeout=TIMEOUT_SECONDS)

    def step() -> int:
        barrier.wait()
        return get_ident()

    thread_ids = run_concurrently(spark, [step] * 8, at_once=2)
    assert (len(thread_ids), len(set(thread_ids))) == (8, 2)
