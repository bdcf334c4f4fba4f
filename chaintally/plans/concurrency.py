"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, action: Callable[[str], object], names: Iterable[str]
) -> None:
    """Run the action for each name in a thread pool, so that stages too small to saturate the cluster overlap.

    If one action fails, the others still run to completion before its exception is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), name
            )
            for name in names
        ]
    for future in futures:
        future.result()
