"""Scratch space on shared storage, for results that must outlive the executors that computed them."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridmart.session import is_local
from gridmart.sources import files


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = tempfile.gettempdir()
    return f"{base_dir.rstrip('/')}/gridmart-{purpose}-{uuid4().hex}"


class Scratch:
    """A directory for the intermediate tables of a single run.

    As a context manager, it deletes the directory on exit. Omit ``with`` if a DataFrame returned to the caller
    still reads from it. The directory is created under ``within``, or under the checkpoint directory by default.
    """

    def __init__(self, spark: SparkSession, within: str | None = None):
        self._spark = spark
        self._folder = (
            f"{within}/draft-{uuid4().hex}"
            if within
            else new_scratch_path(spark, "scratch")
        )

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{uuid4().hex}"

    def keep(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialise a DataFrame and read it back, truncating lineage and giving the planner its actual size."""
        path = self.new_path()
        df.write.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the scratch directory and its contents."""
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()
