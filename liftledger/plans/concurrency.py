"""Submit independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run actions concurrently in the caller's job group. Wait for all of them before raising the first failure."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize an action shared between threads. The first caller runs it while the others wait for the result."""
    lock = threading.Lock()
    cached_action = cache(action)

    def get_result() -> Result:
        with lock:
            return cached_action()

    return get_result
