"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

DEFAULT_PARALLEL_JOBS = 8


def run_concurrently(
    spark: SparkSession,
    actions: Mapping[Name, Callable[[], Result]],
    parallel_jobs: int = DEFAULT_PARALLEL_JOBS,
) -> dict[Name, Result]:
    """Run the actions concurrently and return their results keyed by name.

    Exceptions propagate only after running actions finish, so the caller can safely clean up.
    """
    if parallel_jobs == 1:
        return {name: action() for name, action in actions.items()}
    pool = ThreadPoolExecutor(parallel_jobs)
    try:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
