"""Helpers for concurrent job execution and partition sizing."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use idle cores, and return their results in order.

    The steps inherit the caller's job group and scratch scope. If one fails, the others run to
    completion so that no writes are left in progress, and then the first error is raised.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def estimate_num_tasks(
    spark: SparkSession, total_work: float, work_per_task: int
) -> int:
    """Return the task count for about ``work_per_task`` each, with at least one task per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / work_per_task)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan of few files across all cores, for slow work such as bzip2 compression.

    An input that already has enough partitions is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )
