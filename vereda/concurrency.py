"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Name = TypeVar("Name")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently under the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Iterable[Name], action: Callable[[Name], Result]
) -> dict[Name, Result]:
    """Run ``action`` concurrently for each name and return the results keyed by name."""
    names = list(names)
    return dict(
        zip(names, run_concurrently(spark, *(partial(action, name) for name in names)))
    )


def run_each_isolated(
    spark: SparkSession, names: Iterable[Name], action: Callable[[Name], object]
) -> list[Name]:
    """Run ``action`` concurrently for each name, logging exceptions instead of raising. Return the names that failed."""

    def run_and_flag_failure(name: Name) -> bool:
        try:
            action(name)
        except Exception:
            log.exception("%s failed", name)
            return True
        return False

    return [
        name
        for name, failed in map_concurrently(spark, names, run_and_flag_failure).items()
        if failed
    ]
