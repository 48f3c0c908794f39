"""Eager shuffle file cleanup, which limits a multi-step job's disk usage to that of its largest step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each action finishes, instead of waiting for garbage collection.

    Intended for steps that write their results to shared storage. The previous session setting is restored on exit.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
