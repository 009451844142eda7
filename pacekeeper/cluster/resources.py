"""Helpers for inspecting cluster resources and running Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def is_local_mode(spark: SparkSession) -> bool:
    """Return True for a local master, where tasks run as threads in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that adaptive query execution can't resize.

    An explicit session setting takes precedence. Otherwise the core count is used, with Spark's
    default as a lower bound on a cluster, since it may still scale up.
    """
    if configured := spark.conf.get(SHUFFLE_PARTITIONS_KEY, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently. Waits for all before raising any error."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
