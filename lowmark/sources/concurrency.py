"""Run independent Spark jobs concurrently so that small jobs do not leave cores idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run tasks in a thread pool and return their results, raising only after all have finished.

    Their Spark jobs inherit the caller's job group, so cancelling the group cancels them too.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(tasks) or 1) as pool:
        futures = [pool.submit(inherit_job_group(task)) for task in tasks]
    return [future.result() for future in futures]
