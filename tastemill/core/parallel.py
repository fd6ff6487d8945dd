"""Run independent steps as concurrent Spark jobs so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_parallel(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps as concurrent Spark jobs, and return their results in order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_parallel(spark: SparkSession, func: Callable, *iterables: Iterable) -> list:
    """Like ``map``, but run the calls as concurrent Spark jobs. Intended for a small number of calls."""
    return run_parallel(spark, *(partial(func, *args) for args in zip(*iterables)))
