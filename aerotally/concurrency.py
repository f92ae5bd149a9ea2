"""Submit independent Spark jobs concurrently so that stragglers do not leave executors idle."""

from collections.abc import Callable, Collection
from concurrent.futures import Future, ThreadPoolExecutor
from functools import wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    steps: Collection[Callable[[], Result]],
    at_once: int | None = None,
) -> list[Result]:
    """Run ``steps`` in threads under the caller's job group and return their results in order.

    If any fail, the first failed step's exception is raised after all steps finish, so none is
    still writing when the caller retries. ``at_once`` sets the maximum concurrency.
    """
    with ThreadPoolExecutor(at_once or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def computed_once(compute: Callable[[Any], Any]) -> property:
    """Create a thread-safe cached property. The first caller computes it while the others block.

    Exceptions are cached too, so a failed job is not rerun by every step that needs it.
    """

    @wraps(compute)
    def getter(instance: Any) -> Any:
        new_future: Future = Future()
        cached_future = vars(instance).setdefault(compute.__qualname__, new_future)
        if cached_future is new_future:
            try:
                new_future.set_result(compute(instance))
            except BaseException as error:
                new_future.set_exception(error)
        return cached_future.result()

    return property(getter)
