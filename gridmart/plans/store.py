"""Storage layout for all job outputs under a single root directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridmart.plans.lake import Lake
from gridmart.plans.load import RawTables
from gridmart.plans.warehouse import Warehouse
from gridmart.sources.scratch import new_scratch_path
from gridmart.sources.table import Table
from gridmart.sources.zones import Zones


@dataclass(frozen=True)
class Store:
    """Zones, raw tables, warehouse and lake under one root directory on shared storage."""

    spark: SparkSession
    root: str

    @staticmethod
    def in_scratch(spark: SparkSession) -> Store:
        """Return an empty store in the cluster's checkpoint directory, for trial runs."""
        return Store(spark, new_scratch_path(spark, "store"))

    @property
    def zones(self) -> Zones:
        return Zones(self.spark, f"{self.root}/zones")

    @property
    def raw_tables(self) -> RawTables:
        return RawTables(self.spark, f"{self.root}/raw_tables")

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.root}/warehouse")

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, f"{self.root}/lake")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named derived table and read it back."""
        table = Table(self.spark, f"{self.root}/derived/{name}", df.schema)
        table.overwrite(df, clustered=True)
        return table.read()
