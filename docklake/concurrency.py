"""Submit a job's independent tasks to Spark concurrently."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run tasks in a thread pool. A failure is logged immediately but raised only after all tasks finish."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        future_to_name = {
            pool.submit(inheritable_thread_target(spark)(task)): name
            for name, task in tasks.items()
        }
        for future in as_completed(future_to_name):
            if error := future.exception():
                log.error("%s failed: %s", future_to_name[future], error)
    return {name: future.result() for future, name in future_to_name.items()}
