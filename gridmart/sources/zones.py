"""Data lake zones that a daily file passes through before loading. Each job reads one zone and writes the next."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from gridmart.domain import DATASETS, Dataset, DateRange
from gridmart.sources import schemas
from gridmart.sources.table import DENSE_FILE_OPTIONS, Table

_DAY_PARTITIONING = ("file_date",)
_DATASET_DAY_PARTITIONING = ("dataset", "file_date")


@dataclass(frozen=True)
class Zones:
    """The zone tables under one root directory."""

    spark: SparkSession
    root: str

    @property
    def raw(self) -> Table:
        """One JSON line per fetched file, with its original payload and the positions of the retained records."""
        return Table(
            self.spark,
            f"{self.root}/raw",
            schemas.RAW_ZONE,
            _DATASET_DAY_PARTITIONING,
            format="json",
        )

    def validated(self, dataset: Dataset) -> Table:
        """Return the table of typed, nested records that passed validation."""
        return Table(
            self.spark,
            f"{self.root}/validated/{dataset.name}",
            schemas.VALIDATED[dataset],
            _DAY_PARTITIONING,
        )

    @property
    def quarantine(self) -> Table:
        """Records that failed validation, with the rejection reason."""
        return Table(
            self.spark,
            f"{self.root}/quarantine",
            schemas.REJECTS,
            _DATASET_DAY_PARTITIONING,
        )

    @property
    def validated_files(self) -> Table:
        """One row per file processed by validation."""
        schema = f"{schemas.FILE_FIELDS}, is_readable boolean, records_total bigint"
        return Table(
            self.spark, f"{self.root}/validated_files", schema, _DAY_PARTITIONING
        )

    def staged(self, dataset: Dataset) -> Table:
        """Return the staging table of flattened rows, with their positions in the source document."""
        position_fields = ", ".join(
            f"{name} int" for name in schemas.POSITION_COLUMNS[dataset]
        )
        schema = f"file_id bigint, {position_fields}, {schemas.STAGED[dataset]}"
        path = f"{self.root}/staged/{dataset.name}"
        names = schemas.STAGED_FILE_COLUMN_NAMES
        return Table(
            self.spark,
            path,
            schema,
            _DAY_PARTITIONING,
            file_names=names,
            write_options=DENSE_FILE_OPTIONS,
        )

    @property
    def staged_files(self) -> Table:
        """One row per staged file. A file with only empty arrays stages no rows but still overwrites its day."""
        schema = f"{schemas.FILE_FIELDS}, records_staged bigint"
        return Table(self.spark, f"{self.root}/staged_files", schema, _DAY_PARTITIONING)

    @property
    def last_import(self) -> Table:
        """Report of the data found and missing in the latest import of staged directories."""
        return Table(self.spark, f"{self.root}/last_import", schemas.IMPORT_REPORT)

    def hold_any_of(self, date_range: DateRange) -> bool:
        """Return whether any raw, validated or staged partition exists in the range. Only lists directories."""
        tables = [
            self.raw,
            *map(self.validated, DATASETS),
            *map(self.staged, DATASETS),
            self.staged_files,
        ]
        return any(table.partitions(date_range) for table in tables)
