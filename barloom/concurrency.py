"""Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the steps in a thread pool and return their results by name.

    A failure is raised only after all steps have finished. The steps inherit the caller's job
    group, tags and scheduler pool.
    """
    # Wrap each step separately so that every thread gets its own copy of the local properties.
    wrapped_steps = {
        name: inheritable_thread_target(spark)(step) for name, step in steps.items()
    }
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {name: pool.submit(step) for name, step in wrapped_steps.items()}
    return {name: future.result() for name, future in futures.items()}
