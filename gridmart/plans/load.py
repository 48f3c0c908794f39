"""Load staged files into the three raw tables atomically.

Parquet has no transactions, and a day's partition also holds the only copy of other grids' rows, so a load
never modifies existing files. It writes its changes to new folders (copy-on-write), then commits by creating
a small commit record listing the folders that now make up the three tables. A load interrupted before the
commit has no effect, and readers never see a partial load.

Large days are bucketed by grid, and a load rewrites only the buckets it deletes rows from. Existing rows for the
affected days are counted once; those counts determine the load log, the buckets to rewrite and the task sizes.
"""

from __future__ import annotations

import json
import logging
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from gridmart.domain import ALL_DAYS, DATASETS, Dataset, DateRange
from gridmart.functions.keys import grid_bucket
from gridmart.operators.frames import collect_distinct_dates, join_lookup, union_all
from gridmart.operators.loading import (
    ROLLED_BACK,
    count_by_grid_and_day,
    assign_ids,
    plan_load,
    rows_to_insert,
    with_day,
)
from gridmart.operators.subsets import FileSet
from gridmart.session import run_concurrently
from gridmart.sources import dealing, files, schemas
from gridmart.sources.scratch import Scratch
from gridmart.sources.table import DENSE_FILE_OPTIONS, Table, day_of_folder
from gridmart.sources.zones import Zones

logger = logging.getLogger(__name__)

# A load's (key, version) pair: a backfill window and its file digest, or a stream and its batch.
IdempotencyToken = tuple[str, str]

# A day's bucket is compacted into one folder once small loads have spread it over this many.
MAX_FOLDERS_PER_DAY = 16
# Target rows per bucket within a day, which is roughly how many are rewritten when one grid's day is reloaded.
ROWS_PER_BUCKET = 2_000_000

_PARTITION_COLUMNS = ("bucket", "day")


@dataclass(frozen=True)
class LoadCommit:
    """The commit record of a load. Rows inserted by the load store its ``number`` in ``load_no``.

    ``folders`` lists all folders that make up each raw table after the load. ``tokens`` maps each
    idempotency key to its most recently loaded version and the number of that load.
    """

    number: int = 0
    attempt: str = ""
    last_id: int = 0
    rolled_back_files: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    tokens: dict[str, tuple[str, int]] = field(default_factory=dict)


@dataclass(frozen=True)
class _TableChange:
    """Planned changes to one table. ``rewritten`` lists the folders of buckets that have deletes or need compaction."""

    rewritten: list[str]
    rows_by_day: Counter[date]
    replacing_files: int
    rolled_back_files: int
    rows_inserted: int


@dataclass(frozen=True)
class RawTables:
    """The day-partitioned raw tables and their commit records under a root path. Supports one writer at a time."""

    spark: SparkSession
    root: str

    def read(
        self, datasets: Iterable[Dataset] = DATASETS, days: Container[date] = ALL_DAYS
    ) -> dict[Dataset, DataFrame]:
        """Read the tables as of the latest commit, optionally limited to the given days."""
        last_commit = self.last_load()
        return {
            dataset: self._read(dataset, last_commit, days).drop("bucket")
            for dataset in datasets
        }

    def locations(self) -> dict[Dataset, str | None]:
        """Return a glob pattern matching each table's current folders, or None for an empty table."""
        folders = {
            dataset: ",".join(self.last_load().folders.get(dataset.raw_table, ()))
            for dataset in DATASETS
        }
        roots = {
            dataset: files.escape_glob(self._table(dataset).path)
            for dataset in DATASETS
        }
        return {
            dataset: f"{roots[dataset]}/{{{table_folders}}}" if table_folders else None
            for dataset, table_folders in folders.items()
        }

    def last_load(self) -> LoadCommit:
        """Return the latest commit, or an empty commit if nothing has been loaded."""
        commit_paths = files.find(self.spark, f"{self.root}/loads", "*.json", last=1)
        return (
            LoadCommit(**json.loads(files.read_text(self.spark, commit_paths[0])))
            if commit_paths
            else LoadCommit()
        )

    def find(self, token: IdempotencyToken) -> LoadCommit | None:
        """Return the commit for a token, or None if there is none or another version has superseded it."""
        version, load_number = self.last_load().tokens.get(token[0], (None, 0))
        return (
            LoadCommit(
                **json.loads(files.read_text(self.spark, self._record(load_number)))
            )
            if version == token[1]
            else None
        )

    def log(self, *commits: LoadCommit) -> DataFrame:
        """Return the load log for the given commits, with the outcome for each staged file."""
        log_table = Table(self.spark, f"{self.root}/logs", schemas.LOAD_LOG)
        return log_table.read_folders(
            [f"{log_table.path}/{commit.attempt}" for commit in commits]
        )

    def unused_folders(self) -> list[str]:
        """List superseded folders and those orphaned by interrupted loads. Safe to delete once no job is running."""
        last_commit = self.last_load()
        return [
            f"{self._table(dataset).path}/{folder}"
            for dataset in DATASETS
            for folder in sorted(
                set(self._stored_folders(dataset, "*"))
                - set(last_commit.folders.get(dataset.raw_table, ()))
            )
        ]

    def adopt(self, existing_dfs: Mapping[Dataset, DataFrame]) -> LoadCommit:
        """Initialize the tables from raw rows that were loaded elsewhere, preserving their ids."""
        if self.last_load().number:
            raise FileExistsError(f"The raw tables in {self.root} are already in use")
        commit = self._begin()

        def prepare_for_write(raw_df: DataFrame) -> DataFrame:
            df = with_day(raw_df).withColumn("load_no", F.lit(commit.number))
            rows_by_day = Counter(dict(df.groupBy("day").count().collect()))
            return dealing.repartition_for_write(
                _with_bucket(df, rows_by_day), _PARTITION_COLUMNS
            )

        output_dfs = run_concurrently(
            self.spark, [partial(prepare_for_write, df) for df in existing_dfs.values()]
        )
        return self._commit(commit, dict(zip(existing_dfs, output_dfs)), rewritten={})

    def load(
        self,
        staged_dfs: Mapping[Dataset, DataFrame],
        days: DateRange = ALL_DAYS,
        *,
        listed_files: DataFrame | None = None,
        token: IdempotencyToken | None = None,
        warn_of_gaps: bool = True,
    ) -> LoadCommit:
        """Load each staged file in the range, overwriting its grid and day. Reloading yields the same readings.

        ``listed_files`` lists all staged files by dataset, grid and date, so that empty files are also
        processed. ``token`` is committed with the rows, so that a restarted job can `find` the load.
        Any dataset and day in the range with no staged data is left unchanged, and a warning is logged.
        """
        commit = self._begin()
        in_range = days.covers("file_date")
        staged_dfs = {
            dataset: df.filter(in_range) for dataset, df in staged_dfs.items()
        }
        manifest_df = None if listed_files is None else listed_files.filter(in_range)
        file_dates_df = (
            union_all(df.select("file_date") for df in staged_dfs.values())
            if manifest_df is None
            else manifest_df
        )
        staged_days = (
            collect_distinct_dates(file_dates_df, "file_date") if commit.folders else ()
        )
        existing_dfs = {
            dataset: self._read(dataset, commit, staged_days) for dataset in staged_dfs
        }

        with Scratch(self.spark) as scratch:
            counts_df = scratch.keep(count_by_grid_and_day(existing_dfs, "bucket"))
            plan_load(staged_dfs, existing_dfs, manifest_df, counts_df).write.parquet(
                f"{self.root}/logs/{commit.attempt}"
            )
            log_df = self.log(commit)
            daily_totals, bucket_totals = run_concurrently(
                self.spark,
                [
                    _aggregate_log_by_day(log_df).collect,
                    _bucket_totals(counts_df, log_df).collect,
                ],
            )
            changes = {
                dataset: _plan_table_change(
                    dataset, daily_totals, bucket_totals, commit
                )
                for dataset in staged_dfs
            }
            _log_load_summary(daily_totals, days, staged_dfs if warn_of_gaps else ())

            audit_columns = {
                "loaded_at": F.lit(
                    datetime.now(UTC).replace(tzinfo=None).isoformat()
                ).cast("timestamp_ntz"),
                "load_no": F.lit(commit.number),
            }
            output_dfs = {}
            for dataset, change in changes.items():
                if change.rewritten or change.rows_inserted:
                    table_log_df = log_df.filter(
                        F.col("raw_table") == dataset.raw_table
                    )
                    incoming_df = _with_bucket(
                        rows_to_insert(staged_dfs[dataset]), change.rows_by_day
                    )
                    accepted_df = _exclude_logged_files(
                        incoming_df,
                        table_log_df.filter(F.col("status") == ROLLED_BACK),
                        change.rolled_back_files,
                    )
                    retained_df = self._survivors(
                        dataset,
                        change,
                        table_log_df.filter(F.col("rows_deleted") > 0),
                        counts_df,
                    )
                    new_df = assign_ids(
                        accepted_df,
                        dataset,
                        commit.last_id + 1,
                        _PARTITION_COLUMNS,
                        change.rows_inserted,
                    )
                    output_dfs[dataset] = retained_df.unionByName(
                        new_df.withColumns(audit_columns).select(retained_df.columns)
                    )

        tokens = commit.tokens | (
            {token[0]: (token[1], commit.number)} if token else {}
        )
        commit = replace(
            commit,
            tokens=tokens,
            rolled_back_files=sum(
                change.rolled_back_files for change in changes.values()
            ),
        )
        return self._commit(
            commit,
            output_dfs,
            {dataset: change.rewritten for dataset, change in changes.items()},
        )

    def _survivors(
        self,
        dataset: Dataset,
        change: _TableChange,
        replacing_files_df: DataFrame,
        counts_df: DataFrame,
    ) -> DataFrame:
        """Return rows in the rewritten buckets that no file replaces, repartitioning large results using ``counts_df``."""

        def exclude_replaced(df: DataFrame) -> DataFrame:
            return _exclude_logged_files(
                _with_bucket(df, change.rows_by_day),
                replacing_files_df,
                change.replacing_files,
            )

        retained_df = exclude_replaced(self._read_folders(dataset, change.rewritten))
        if change.rows_by_day.total() - change.rows_inserted <= dealing.MAX_TASK_ROWS:
            return retained_df
        partition_path = F.concat(
            F.lit("bucket="),
            F.col("bucket").cast("string"),
            F.lit("/day="),
            F.col("day").cast("string"),
        )
        is_rewritten = partition_path.isin(
            [folder.split("/", 1)[1] for folder in change.rewritten]
        )
        retained_counts_df = exclude_replaced(
            counts_df.filter((F.col("raw_table") == dataset.raw_table) & is_rewritten)
        )
        return dealing.repartition_for_write(
            retained_df,
            _PARTITION_COLUMNS,
            retained_counts_df.groupBy(*_PARTITION_COLUMNS).agg(
                F.sum("count").alias("count")
            ),
        )

    def _begin(self) -> LoadCommit:
        last_commit = self.last_load()
        load_number = last_commit.number + 1
        return replace(
            last_commit,
            number=load_number,
            attempt=f"load={load_number:06d}-{uuid4().hex[:12]}",
            rolled_back_files=0,
        )

    def _commit(
        self,
        commit: LoadCommit,
        output_dfs: Mapping[Dataset, DataFrame],
        rewritten: Mapping[Dataset, list[str]],
    ) -> LoadCommit:
        """Write the clustered rows, then the commit record that adds their folders and supersedes the rewritten ones."""

        def write_dataset(dataset: Dataset) -> int:
            observation = Observation()
            attempt_table = replace(
                self._table(dataset),
                path=f"{self._table(dataset).path}/{commit.attempt}",
            )
            attempt_table.overwrite(
                output_dfs[dataset].observe(observation, F.max("id").alias("last")),
                clustered=True,
            )
            return observation.get.get("last") or 0

        last_ids = run_concurrently(
            self.spark, [partial(write_dataset, dataset) for dataset in output_dfs]
        )
        folders = dict(commit.folders)
        for dataset in output_dfs:
            previous_folders, superseded_folders = folders.get(
                dataset.raw_table, ()
            ), set(rewritten.get(dataset, ()))
            retained_folders = [
                folder
                for folder in previous_folders
                if folder not in superseded_folders
            ]
            folders[dataset.raw_table] = retained_folders + self._stored_folders(
                dataset, commit.attempt
            )
        commit = replace(
            commit, last_id=max([commit.last_id, *last_ids]), folders=folders
        )
        files.create_text(
            self.spark,
            self._record(commit.number),
            json.dumps(asdict(commit), indent=1),
        )
        return commit

    def _read(
        self, dataset: Dataset, commit: LoadCommit, days: Container[date]
    ) -> DataFrame:
        """Read the given days of a table as of a commit.

        Rows whose ``from_date`` does not start with a date are in the null day partition, which only `ALL_DAYS` includes.
        """
        folders = commit.folders.get(dataset.raw_table, ())
        if days != ALL_DAYS:
            folders = [
                folder
                for folder in folders
                if (day := day_of_folder(folder)) and day in days
            ]
        return self._read_folders(dataset, folders)

    def _read_folders(self, dataset: Dataset, folders: Sequence[str]) -> DataFrame:
        table = self._table(dataset)
        return table.read_folders([f"{table.path}/{folder}" for folder in folders])

    def _table(self, dataset: Dataset) -> Table:
        schema = f"{schemas.RAW[dataset]}, load_no int, bucket int, day date"
        return Table(
            self.spark,
            f"{self.root}/{dataset.raw_table}",
            schema,
            _PARTITION_COLUMNS,
            write_options=DENSE_FILE_OPTIONS,
        )

    def _stored_folders(self, dataset: Dataset, attempt: str) -> list[str]:
        paths = files.find(
            self.spark, self._table(dataset).path, f"{attempt}/bucket=*/day=*"
        )
        return ["/".join(path.split("/")[-3:]) for path in paths]

    def _record(self, load_number: int) -> str:
        return f"{self.root}/loads/{load_number:09d}.json"


def load_staged_zone(
    zones: Zones,
    raw_tables: RawTables,
    days: DateRange = ALL_DAYS,
    file_set: FileSet | None = None,
    token: IdempotencyToken | None = None,
) -> LoadCommit:
    """Load a date range from the staged zone, optionally limited to the files in ``file_set``."""
    staged_dfs, manifest_df = {
        dataset: zones.staged(dataset).read(days) for dataset in DATASETS
    }, zones.staged_files.read(days)
    if file_set:
        staged_dfs, manifest_df = {
            dataset: file_set.only(df, dataset) for dataset, df in staged_dfs.items()
        }, file_set.only(manifest_df)
    return raw_tables.load(staged_dfs, days, listed_files=manifest_df, token=token)


def _aggregate_log_by_day(log_df: DataFrame) -> DataFrame:
    """Aggregate a load log by table and day."""
    return log_df.groupBy("raw_table", F.col("file_date").alias("day")).agg(
        F.count_if(F.col("rows_deleted") > 0).alias("replacing"),
        F.count_if(F.col("status") == ROLLED_BACK).alias("refused"),
        F.sum("rows_inserted").alias("inserted"),
        F.sum("rows_deleted").alias("deleted"),
    )


def _bucket_totals(counts_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the existing row count per table, day and bucket, and whether the load replaces any of those rows."""
    joined_df = counts_df.join(
        log_df.withColumnRenamed("file_date", "day"),
        ["raw_table", "grid_id", "day"],
        "left",
    )
    has_deletes = (F.count_if(F.col("rows_deleted") > 0) > 0).alias("loses_rows")
    return joined_df.groupBy("raw_table", "day", "bucket").agg(
        F.sum("count").alias("rows"), has_deletes
    )


def _plan_table_change(
    dataset: Dataset,
    daily_totals: Sequence[Row],
    bucket_totals: Sequence[Row],
    commit: LoadCommit,
) -> _TableChange:
    table_totals = [
        total for total in daily_totals if total.raw_table == dataset.raw_table
    ]
    rows_by_day = Counter(
        {total.day: total.inserted - total.deleted for total in table_totals}
    )
    folders_by_partition = defaultdict(list)
    folders_to_rewrite = []
    for folder in commit.folders.get(dataset.raw_table, ()):
        folders_by_partition[folder.split("/", 1)[1]].append(folder)
    for bucket_total in bucket_totals:
        if (
            bucket_total.raw_table == dataset.raw_table
            and bucket_total.day in rows_by_day
        ):
            rows_by_day[bucket_total.day] += bucket_total.rows
            folders = folders_by_partition[
                f"bucket={bucket_total.bucket}/day={bucket_total.day}"
            ]
            folders_to_rewrite += (
                folders
                if bucket_total.loses_rows or len(folders) >= MAX_FOLDERS_PER_DAY
                else []
            )
    change_counts = (
        sum(total[name] for total in table_totals)
        for name in ("replacing", "refused", "inserted")
    )
    return _TableChange(folders_to_rewrite, rows_by_day, *change_counts)


def _log_load_summary(
    daily_totals: Sequence[Row], days: DateRange, expected_datasets: Iterable[Dataset]
) -> None:
    for total in sorted(total for total in daily_totals if total.refused):
        logger.error(
            "%s %s: rolled back for %d grid(s)",
            total.raw_table,
            total.day,
            total.refused,
        )
    for dataset in expected_datasets:
        staged_days = {
            total.day for total in daily_totals if total.raw_table == dataset.raw_table
        }
        if missing_days := days.lacking(
            staged_days, {total.day for total in daily_totals}
        ):
            logger.warning("Nothing is staged of %s for %s", dataset.name, missing_days)


def _with_bucket(df: DataFrame, rows_by_day: Mapping[date | None, int]) -> DataFrame:
    """Add the ``bucket`` column, deriving each day's bucket count from its row count.

    Loads locate a grid's buckets by scanning the stored rows, so a day's bucket count may change between loads.
    """
    bucket_counts = {
        day: -(-count // ROWS_PER_BUCKET)
        for day, count in rows_by_day.items()
        if day and count > ROWS_PER_BUCKET
    }
    bucket_count_map = F.from_json(
        F.lit(json.dumps({str(day): count for day, count in bucket_counts.items()})),
        "map<string, int>",
    )
    return df.withColumn(
        "bucket",
        grid_bucket(
            F.coalesce(bucket_count_map.cast("map<date, int>")[F.col("day")], F.lit(1))
        ),
    )


def _exclude_logged_files(
    df: DataFrame, logged_files_df: DataFrame, file_count: int
) -> DataFrame:
    """Drop rows whose grid and day match any of the ``file_count`` files in ``logged_files_df``."""
    if not file_count:
        return df
    file_keys_df = logged_files_df.select("grid_id", F.col("file_date").alias("day"))
    return join_lookup(df, file_keys_df, ["grid_id", "day"], "left_anti", file_count)
