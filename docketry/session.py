"""SparkSession setup and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance and cleanup; results never depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("docketry")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent tasks concurrently and return their results in submission order.

    Waits for all tasks to finish before returning or raising, so a failure leaves no job running.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession, items: Sequence[Any], *stages: Callable[[Any], Any]
) -> None:
    """Pipeline ``items`` through ``stages``, with each item one stage behind the previous one.

    Each stage processes the items in order, while different stages run concurrently.
    """
    for step in range(len(items) + len(stages) - 1):
        scheduled = [(stage, step - offset) for offset, stage in enumerate(stages)]
        run_concurrently(
            spark,
            *(
                partial(stage, items[i])
                for stage, i in scheduled
                if 0 <= i < len(items)
            ),
        )
