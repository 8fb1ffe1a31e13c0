"""Submit independent Spark jobs concurrently so that one model's short stages do not leave the cluster idle."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 10

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run the functions concurrently in the caller's job group and return their results in input order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inherit_job_group(func)) for func in funcs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_per_key(
    spark: SparkSession, keys: Iterable[Key], func: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``func`` concurrently for each key, e.g. one distributed fit per cluster or fold."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *[partial(func, key) for key in keys]))
    )
