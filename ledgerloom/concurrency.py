"""Submit independent Spark jobs concurrently so that small tables don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``job`` on each item in a thread pool and return the results keyed by item.

    The jobs inherit the caller's job group and scheduler pool. If one fails, the others still
    finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each job separately: jobs sharing one copy of the thread-local properties would
        # overwrite each other's SQL execution ID.
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], None]) -> None:
    """Run independent jobs concurrently; see ``map_concurrently``."""
    map_concurrently(spark, jobs, lambda job: job())
