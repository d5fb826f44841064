"""Helpers for creating a Spark session and running independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark clean up checkpoint files for intermediate results that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A report or experiment compiles several hundred stages, many of them repeated; the default cache size is only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_TASKS = 8


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, overridden by ``conf``.

    The master and resource sizing are left to ``spark-submit`` unless specified.
    """
    builder = SparkSession.builder.appName("patronage").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, tasks: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent tasks in a thread pool so that their Spark jobs share the cluster instead of queueing.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels their jobs too. They also
    share the caller's scratch directory.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_TASKS) as pool:
        futures = {
            name: pool.submit(copy_context().run, inherit_properties(task))
            for name, task in tasks.items()
        }
        return {name: future.result() for name, future in futures.items()}


def run_once(task: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe memoised wrapper: the first caller runs ``task`` and others wait for the cached result."""
    lock, cached_task = Lock(), cache(task)

    def get_result() -> Result:
        with lock:
            return cached_task()

    return get_result
