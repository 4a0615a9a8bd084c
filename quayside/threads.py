"""Run independent, I/O-bound Spark actions and catalog calls concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently in the caller's job group and scratch scope; return the results."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
        return [future.result() for future in futures]


def parallel_map(
    func: Callable[[Item], Result], items: Iterable[Item], max_workers: int = 8
) -> list[Result]:
    """Apply ``func``, typically a catalog or file system call, to each item in a thread pool."""
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(func, items))
