"""Create a Spark session and submit jobs to it."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_session(
    app_name: str = "tiermill",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session in UTC, with adaptive query execution enabled and the web UI disabled.

    Resource settings come from ``spark-submit`` and the cluster defaults unless overridden here.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.ui.enabled": "false",
            # Recording a Python call site for every column expression slows down building plans.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run an independent Spark action per item concurrently and return the results in input order.

    Overlapping jobs keeps the cluster from idling while straggler tasks finish. Each thread
    inherits the caller's job group, so cancelling the group cancels all of the jobs.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
