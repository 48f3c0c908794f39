"""Run a job against a store. The exit status is 1 if any data is held back, stale, rolled back or fails reconciliation."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.domain import (
    CALENDAR,
    DATASETS,
    GENERATION,
    INTENSITY,
    REGIONAL,
    Dataset,
    DateRange,
    get_target_date,
)
from gridmart.operators.conform import conform_all
from gridmart.operators.landing import parse_day_files
from gridmart.operators.monitoring import StaleDataError, require_fresh
from gridmart.plans import (
    backfill,
    catalog,
    importing,
    intake,
    lake,
    load,
    replay,
    runs,
    warehouse,
)
from gridmart.plans.store import Store
from gridmart.queries.catalog import all_queries
from gridmart.session import LANDED_FILE_SETTINGS, build_session
from gridmart.sources import inputs
from gridmart.sources.staged_files import read_staged_files
from gridmart.streaming.alerts import MissAlertStream
from gridmart.streaming.landing import LandingStream
from gridmart.streaming.pairs import IntensityMixStream
from gridmart.streaming.upserts import DailyIntensityStream, RegionalMixStream

logger = logging.getLogger(__name__)

_OPTIONS = {
    "--store": dict(
        required=True,
        help="folder on shared storage that holds zones, raw tables, warehouse and lake",
    ),
    "--inputs": dict(help="folder of input tables, <name>.parquet"),
    "--day-files": dict(
        help="folder of JSON files, <grid id>/<dataset>/<day>.json, instead of --inputs"
    ),
    "--staged-files": dict(
        help="folder of <dataset>/<day>.parquet or <dataset>/file_date=<day>/, instead of --inputs"
    ),
    "--grid-folders": dict(
        required=True, help="folder of staged files, <grid id>/<dataset>/<day>.parquet"
    ),
    "--grid-id": dict(
        type=int, help="the only grid; a folder of files then has no level for it"
    ),
    "--schema": dict(
        help="register the models under this name in the session's catalog"
    ),
    "--from-date": dict(type=date.fromisoformat, help="first day"),
    "--to-date": dict(type=date.fromisoformat, help="last day, included"),
    "--run-date": dict(
        type=date.fromisoformat,
        help="the day before this one is handled; by default today in UTC",
    ),
    "--calendar-end": dict(
        type=date.fromisoformat,
        default=CALENDAR.last,
        help="last day of the date dimension",
    ),
    "--dataset": dict(
        choices=["all", *(dataset.name for dataset in DATASETS)], default="all"
    ),
    "--skip-ingest": dict(
        action="store_true", help="start from what the raw zone holds"
    ),
    "--skip-load": dict(action="store_true", help="stop after staging"),
    "--skip-transform": dict(action="store_true", help="stop after loading"),
    "--interval": dict(
        help='keep running and look for files this often, as in "5 minutes"'
    ),
    "--output": dict(
        help="new folder for the result as Parquet; without it the first rows are shown"
    ),
    "job": dict(
        choices=[
            "landing",
            "daily-intensity",
            "regional-mix",
            "intensity-mix",
            "miss-alerts",
        ]
    ),
    "name": dict(
        choices=sorted(all_queries()), metavar="name", help="one of %(choices)s"
    ),
}
_DATE_RANGE_OPTIONS = ("--store", "--from-date", "--to-date")
_LANDED_FILE_OPTIONS = ("--inputs", "--day-files", "--grid-id")

# A command returns False on failure.
Command = Callable[[SparkSession, Namespace], bool | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


class UsageError(ValueError):
    """Raised when a command is given an invalid combination of options."""


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit status."""
    parser = argparse.ArgumentParser(prog="gridmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridmart").setLevel(logging.INFO)
    reads_landed_table = (
        "day_files" in args and args.inputs or getattr(args, "job", None) == "landing"
    )
    spark = build_session(settings=LANDED_FILE_SETTINGS if reads_landed_table else None)
    try:
        return 1 if args.command(spark, args) is False else 0
    except UsageError as error:
        parser.error(str(error))
    except (StaleDataError, lake.NothingStagedError) as error:
        logger.error("%s", error)
        return 1


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options
        return command

    return register


@_command(
    "run",
    *_DATE_RANGE_OPTIONS,
    *_LANDED_FILE_OPTIONS,
    "--skip-ingest",
    "--skip-load",
    "--skip-transform",
    "--calendar-end",
    "--schema",
)
def _run(spark: SparkSession, args: Namespace) -> bool:
    """Ingest, validate, stage and load a date range, then build, test and publish the warehouse."""
    result = runs.run_date_range(
        Store(spark, args.store),
        (
            None
            if args.skip_ingest
            else _read_landed_files(spark, args, _get_date_range(args))
        ),
        _get_date_range(args),
        skip_ingest=args.skip_ingest,
        skip_load=args.skip_load,
        skip_transform=args.skip_transform,
        calendar=_calendar(args),
    )
    if not args.skip_load and not args.skip_transform:
        _register_warehouse(spark, args, data_dir=None)
    return result.succeeded


@_command("ingest", *_DATE_RANGE_OPTIONS, *_LANDED_FILE_OPTIONS)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest fetched files into the raw zone."""
    intake.land(
        Store(spark, args.store).zones,
        _read_landed_files(spark, args, _get_date_range(args)),
        _get_date_range(args),
    )


@_command("validate", *_DATE_RANGE_OPTIONS, *_LANDED_FILE_OPTIONS)
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate records from the raw zone or the given files, routing them to the validated zone or quarantine."""
    zones = Store(spark, args.store).zones
    date_range = _get_date_range(args)
    if args.inputs or args.day_files:
        intake.validate(
            zones,
            parse_day_files(_read_landed_files(spark, args, date_range)),
            date_range,
        )
    else:
        intake.validate(zones, intake.raw_day_files(zones, date_range), date_range)


@_command("stage", *_DATE_RANGE_OPTIONS)
def _stage(spark: SparkSession, args: Namespace) -> None:
    """Flatten validated records into the staged zone."""
    intake.stage(Store(spark, args.store).zones, _get_date_range(args))


@_command("import", *_DATE_RANGE_OPTIONS, "--grid-folders", "--grid-id")
def _import(spark: SparkSession, args: Namespace) -> None:
    """Import staged daily files from per-grid directories into the staged zone."""
    importing.import_folders(
        Store(spark, args.store).zones,
        args.grid_folders,
        _get_date_range(args),
        args.grid_id,
    )


@_command("replay", *_DATE_RANGE_OPTIONS)
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Reload the raw tables using only the raw zone."""
    store = Store(spark, args.store)
    replay.replay(store.zones, store.raw_tables, _get_date_range(args))


@_command("load", *_DATE_RANGE_OPTIONS, "--inputs", "--staged-files", "--grid-id")
def _load(spark: SparkSession, args: Namespace) -> bool:
    """Load the staged zone, or the given staged data, into the raw tables."""
    store = Store(spark, args.store)
    date_range = _get_date_range(args)
    staged_inputs = _read_staged_inputs(spark, args, DATASETS)
    result = (
        store.raw_tables.load(staged_inputs, date_range)
        if staged_inputs
        else load.load_staged_zone(store.zones, store.raw_tables, date_range)
    )
    return not result.rolled_back_files


@_command("adopt", "--store", "--inputs")
def _bootstrap_raw_tables(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a new store's raw tables from those in --inputs."""
    Store(spark, args.store).raw_tables.adopt(
        inputs.read_raw_tables(spark, _get_inputs_dir(args))
    )


@_command("build", "--store", "--inputs", "--calendar-end", "--schema")
def _build(spark: SparkSession, args: Namespace) -> bool:
    """Build, test and publish the warehouse from the store's raw tables, or those in --inputs."""
    held_grids = warehouse.build(
        Store(spark, args.store).warehouse,
        _read_raw_tables(spark, args),
        calendar=_calendar(args),
    )
    _register_warehouse(spark, args, args.inputs)
    return not held_grids


@_command("audit", "--store", "--inputs", "--calendar-end")
def _audit(spark: SparkSession, args: Namespace) -> bool:
    """Run the data tests and write their report, without publishing."""
    report = warehouse.audit(
        Store(spark, args.store).warehouse,
        _read_raw_tables(spark, args),
        calendar=_calendar(args),
    )
    return _check_no_violations(report.filter(~F.col("passed")))


@_command("nightly-load", "--store", "--run-date", *_LANDED_FILE_OPTIONS)
def _nightly_load(spark: SparkSession, args: Namespace) -> bool:
    """Load yesterday's files into the raw tables."""
    target_date = get_target_date(_get_run_date(args))
    landed_files = _read_landed_files(spark, args, DateRange(target_date, target_date))
    return runs.nightly_load(
        Store(spark, args.store), landed_files, _get_run_date(args)
    ).succeeded


@_command(
    "nightly-transform",
    "--store",
    "--run-date",
    "--inputs",
    "--calendar-end",
    "--schema",
)
def _nightly_transform(spark: SparkSession, args: Namespace) -> bool:
    """Build, test and publish the warehouse for the grids that have yesterday's data."""
    target = Store(spark, args.store).warehouse
    report = runs.nightly_transform(
        target, _read_raw_tables(spark, args), _get_run_date(args), _calendar(args)
    )
    _register_warehouse(spark, args, args.inputs)
    return _check_no_violations(report.filter(F.col("status") != "ok"))


@_command("freshness", "--store", "--run-date", "--inputs", "--grid-id")
def _check_freshness(spark: SparkSession, args: Namespace) -> None:
    """Fail unless every grid, or the given one, has yesterday's national readings."""
    require_fresh(
        conform_all(_read_raw_tables(spark, args)),
        get_target_date(_get_run_date(args)),
        args.grid_id,
    )


@_command("backfill", *_DATE_RANGE_OPTIONS, *_LANDED_FILE_OPTIONS)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range in 14-day windows. Rerun to resume after an interruption."""
    backfill.backfill(
        Store(spark, args.store),
        _read_landed_files(spark, args, _get_date_range(args)),
        _get_date_range(args),
    )


@_command(
    "publish",
    *_DATE_RANGE_OPTIONS,
    "--dataset",
    "--inputs",
    "--staged-files",
    "--grid-id",
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the staged zone, or the given staged data, to the lake."""
    store = Store(spark, args.store)
    datasets = [
        dataset for dataset in DATASETS if args.dataset in ("all", dataset.name)
    ]
    staged_inputs = _read_staged_inputs(spark, args, datasets)
    lake.publish(
        store.lake,
        staged_inputs
        or {
            dataset: store.zones.staged(dataset).read(_get_date_range(args))
            for dataset in datasets
        },
    )


@_command("curate", "--store")
def _curate(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the lake's national daily intensity mart, and its three marts for all regions."""
    lake.curate_daily_intensity(Store(spark, args.store).lake)
    lake.curate_marts(Store(spark, args.store).lake)


@_command("verify", "--store")
def _verify(spark: SparkSession, args: Namespace) -> bool:
    """Reconcile national daily intensity between the raw tables and the lake."""
    store = Store(spark, args.store)
    raw_national = store.raw_tables.read([INTENSITY])[INTENSITY]
    report = lake.verify_equivalence(
        store.lake, raw_national, store.lake.raw(INTENSITY).read()
    )
    return _check_no_violations(report.filter(~F.col("is_equivalent")))


@_command("stream", "job", "--store", "--inputs", "--interval")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the table files in --inputs, resuming from its last checkpoint."""
    root = f"{args.store}/streams/{args.job}"
    if args.job == "landing":
        job = LandingStream(Store(spark, args.store).raw_tables, root)
        input_streams = [inputs.stream_landed_files(spark, _get_inputs_dir(args))]
    else:
        job, *datasets = {
            "daily-intensity": (DailyIntensityStream(spark, root), INTENSITY),
            "regional-mix": (RegionalMixStream(spark, root), REGIONAL),
            "intensity-mix": (IntensityMixStream(spark, root), INTENSITY, GENERATION),
            "miss-alerts": (MissAlertStream(spark, root), INTENSITY),
        }[args.job]
        input_streams = [
            inputs.stream_table(spark, _get_inputs_dir(args), dataset.raw_table)
            for dataset in datasets
        ]
    job.start(*input_streams, interval=args.interval).awaitTermination()


@_command("unused", "--store")
def _list_unused(spark: SparkSession, args: Namespace) -> None:
    """List the directories superseded by later loads and builds."""
    store = Store(spark, args.store)
    for folder in store.raw_tables.unused_folders() + store.warehouse.unused_folders():
        print(folder)


@_command("query", "name", "--inputs", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries over the tables in --inputs."""
    result = all_queries()[args.name](spark, _get_inputs_dir(args))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _get_date_range(args: Namespace) -> DateRange:
    return DateRange(args.from_date, args.to_date)


def _calendar(args: Namespace) -> DateRange:
    return DateRange(CALENDAR.first, args.calendar_end)


def _get_run_date(args: Namespace) -> date:
    return args.run_date or datetime.now(UTC).date()


def _get_inputs_dir(args: Namespace) -> str:
    if not args.inputs:
        raise UsageError(
            "this command needs --inputs"
            + (" or --day-files" if "day_files" in args else "")
        )
    return args.inputs


def _read_landed_files(
    spark: SparkSession, args: Namespace, date_range: DateRange
) -> DataFrame:
    if args.day_files:
        return inputs.read_day_files(spark, args.day_files, date_range, args.grid_id)
    return _filter_by_grid(inputs.read_landed_files(spark, _get_inputs_dir(args)), args)


def _filter_by_grid(df: DataFrame, args: Namespace) -> DataFrame:
    return df if args.grid_id is None else df.filter(F.col("grid_id") == args.grid_id)


def _read_staged_inputs(
    spark: SparkSession, args: Namespace, datasets: Sequence[Dataset]
) -> dict[Dataset, DataFrame]:
    date_range = _get_date_range(args)
    if staged_dir := args.staged_files:
        return {
            dataset: read_staged_files(
                spark, f"{staged_dir}/{dataset.name}", dataset, date_range, args.grid_id
            )
            for dataset in datasets
        }
    if args.grid_id is not None and not args.inputs:
        raise UsageError("--grid-id needs --inputs or --staged-files")
    tables = (
        inputs.read_staged_tables(spark, args.inputs, datasets) if args.inputs else {}
    )
    return {
        dataset: _filter_by_grid(df.filter(date_range.covers("file_date")), args)
        for dataset, df in tables.items()
    }


def _read_raw_tables(spark: SparkSession, args: Namespace) -> dict[Dataset, DataFrame]:
    return (
        inputs.read_raw_tables(spark, args.inputs)
        if args.inputs
        else Store(spark, args.store).raw_tables.read()
    )


def _register_warehouse(
    spark: SparkSession, args: Namespace, data_dir: str | None
) -> None:
    """Register the warehouse if --schema is set, with views on the raw tables in ``data_dir`` or, if unset, the store."""
    if args.schema:
        store = Store(spark, args.store)
        locations = (
            inputs.raw_locations(data_dir) if data_dir else store.raw_tables.locations()
        )
        catalog.register(store.warehouse, locations, args.schema)


def _check_no_violations(violations: DataFrame) -> bool:
    """Return True if there are no violations. Otherwise show the first rows and return False."""
    if violations.isEmpty():
        return True
    violations.show(truncate=False)
    return False
