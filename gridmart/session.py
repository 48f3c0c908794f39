"""Spark session configuration and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes to only a few date partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# For jobs that read landed files. Each body can be megabytes, so the default 4,096-row batch may overflow a buffer.
LANDED_FILE_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "512"}

LOCAL_DEFAULTS = {
    # Task and file overhead is low in local mode, and skewed dates or keys stay below cluster-scale thresholds.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Stages finish before their generated code is JIT-compiled, so generating less code is faster.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Static configs, which can only be set at session startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One warehouse build generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.conf.get("spark.master", "").partition("[")[0] == "local"


def build_session(
    app_name: str = "gridmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying the tuned defaults to any config that is not already set.

    The master and resources come from ``spark-submit`` or ``settings``. Every job also runs in an untuned session.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in (
        DEFAULTS | LOCAL_DEFAULTS if is_local(spark) else DEFAULTS
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order.

    If one fails, the others still finish before its error is raised, so no write is left running.
    """
    with ThreadPoolExecutor(max_workers=12) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def running_ahead(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int
) -> Iterator[Iterator[T]]:
    """Yield an ordered iterator over the results of independent actions, prefetching later ones in the background.

    On exit, running actions are awaited and pending actions are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)
