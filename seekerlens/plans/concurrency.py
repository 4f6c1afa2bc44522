"""Run independent Spark jobs concurrently, so small jobs use capacity left idle by large ones."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 16

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `action` on each item concurrently and return the results keyed by item.

    The first error in input order is raised after all calls have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Each call gets its own copy of the caller's job group and other local properties.
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_in_dependency_order(
    spark: SparkSession,
    action: Callable[[Item], None],
    deps: Mapping[Item, Iterable[Item]],
) -> None:
    """Run `action` on each key of `deps` as soon as the keys it depends on have completed.

    After an error, no new calls are submitted. The error is raised once in-flight calls finish.
    """
    sorter = TopologicalSorter({item: deps.keys() & deps[item] for item in deps})
    sorter.prepare()
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        running = {}
        while sorter.is_active():
            for item in sorter.get_ready():
                running[pool.submit(inheritable_thread_target(spark)(action), item)] = (
                    item
                )
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                future.result()
                sorter.done(running.pop(future))
