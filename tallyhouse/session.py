"""Helpers for creating a Spark session and running independent actions on it concurrently."""

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single job generates more classes than the default codegen cache holds, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_local_settings(cores: int) -> dict[str, str]:
    """Return Spark settings that use all cores of a single machine on small inputs."""
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        # Listing local directories sequentially is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        # By default Hadoop writes a checksum file for each file, which doubles the cost of writing small files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's default settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def expose_package_to_workers(spark: SparkSession) -> None:
    """Add this package's location to the Python workers' PYTHONPATH. Remote executors need their own copy."""
    environment = spark.sparkContext.environment
    package_root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, package_root]))


def limit_scan_partition_size(spark: SparkSession) -> None:
    """Limit file scan partitions to 16 MB, unless the session already configures a size.

    A vote takes a few bytes in Parquet but about a hundred in a sort or an aggregation, so tasks would spill at Spark's
    default of 128 MB.
    """
    if spark.conf.get(SCAN_BYTES_SETTING, None) is None:
        spark.conf.set(SCAN_BYTES_SETTING, "16m")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets small writes use the cores that a large write leaves idle. All actions have finished by the time
    this function returns or raises.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
