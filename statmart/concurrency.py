"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    step_fn: Callable[[str], Result],
    names: Iterable[str],
    after: Mapping[str, Iterable[str]] | None = None,
) -> dict[str, Result]:
    """Call `step_fn` for each name in a separate thread and return the results by name.

    `after` maps a name to its dependencies; only those listed earlier in `names` apply. A step waits
    for its dependencies and is skipped if any of them raises. Threads inherit the caller's job group,
    so cancelling the group cancels them all.
    """

    def run_step(name: str, upstream_futures: list[Future]) -> Result:
        for future in upstream_futures:
            future.result()
        return step_fn(name)

    names = list(names)
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        for name in names:
            upstream_futures = [
                futures[dep] for dep in (after or {}).get(name, ()) if dep in futures
            ]
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_step), name, upstream_futures
            )
    return {name: future.result() for name, future in futures.items()}
