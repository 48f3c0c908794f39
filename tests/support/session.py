"""Spark session setup and shared table paths for the tests."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from gridmart.session import build_session


def get_shared_tables_path(scale_factor: str) -> str:
    """Return the shared tables directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def start_session(work_dir: Path) -> SparkSession:
    """Start a local session tuned for many small jobs, using a non-UTC time zone to expose time zone dependencies."""
    spark_conf = {
        "spark.master": "local[*,2]",
        "spark.checkpoint.dir": str(work_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(work_dir / "catalog"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-Djdk.lang.Process.launchMechanism=vfork"
        ),
        # Hadoop spawns a process for every local file it creates, including checksum files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    return build_session("gridmart-tests", spark_conf)
