"""Submit independent Spark jobs concurrently so small jobs can use capacity left idle by large ones."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENCY = 16


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run all actions to completion, then return their results in submission order or raise the first failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
