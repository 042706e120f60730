"""Helpers for running Spark actions concurrently and shipping Python code to executors."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in separate threads and return their results in order.

    This overlaps one action's query planning and straggler tasks with the others' work. Threads
    inherit the caller's job group, and a failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules' functions by value, so executors do not need the package installed."""
    for module_name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[module_name])
