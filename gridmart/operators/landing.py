"""Parse landed daily files and filter their records to the requested date.

A *day file* row contains the file metadata, the ``records`` with their positions (null if the body cannot
be parsed) and the ``unreadable_body``. All transformations here are row-level and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions.json_values import parse_json_array, as_string
from gridmart.functions.periods import is_stray
from gridmart.operators.frames import evaluate_once
from gridmart.sources.schemas import FILE_COLUMNS

# Sentinel record position used to report a file whose body cannot be parsed.
WHOLE_FILE_POS = -1


def parse_day_files(landed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each body into records, keeping ``passthrough_cols``. Duplicate JSON keys resolve to the last value."""
    landed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    records = F.transform(
        parse_json_array("body"),
        lambda record, position: F.struct(
            position.alias("record_pos"), record.alias("record")
        ),
    )
    return evaluate_once(landed, records=records).select(
        *FILE_COLUMNS,
        *passthrough_cols,
        "records",
        F.when(F.col("records").isNull(), F.col("body")).alias("unreadable_body"),
    )


def explode_records(day_files: DataFrame) -> DataFrame:
    """Explode to one row per record, with a placeholder row so that files without records are not dropped.

    The placeholder's ``record_pos`` is `WHOLE_FILE_POS` for an unreadable body and null for an empty array.
    """
    exploded = day_files.select(
        *FILE_COLUMNS,
        F.col("records").isNotNull().alias("is_readable"),
        "unreadable_body",
        "records",
    ).select(*FILE_COLUMNS, "is_readable", "unreadable_body", F.inline_outer("records"))
    return exploded.withColumn(
        "record_pos",
        F.when(F.col("is_readable"), F.col("record_pos")).otherwise(WHOLE_FILE_POS),
    )


def select_rejected_records(records: DataFrame) -> DataFrame:
    """Return records with a rejection ``reason``, projected to the quarantine schema for later repair."""
    return records.filter(F.col("reason").isNotNull()).select(
        "file_id", "record_pos", "grid_id", "dataset", "file_date", "reason", "payload"
    )


def payload() -> Column:
    """Return the record serialised as JSON, or the raw body if the file could not be parsed."""
    return F.coalesce("unreadable_body", F.to_json("record"), F.lit("null"))


def keep_requested_day(landed: DataFrame) -> DataFrame:
    """Return each file with its status and the positions of records whose ``from`` starts with the file date.

    The source returns a 24-hour window that overlaps adjacent days, whose records are excluded from ``kept``.
    Elements without a ``from`` string belong to no other file either, so they are listed in ``undated`` for validation
    to quarantine. ``body`` is passed through unchanged because a JSON round trip does not preserve every number.
    """

    def matching_positions(predicate: Callable[[Column], Column]) -> Column:
        return F.filter(
            "records", lambda item: predicate(_extract_from_text(item["record"]))
        )["record_pos"]

    record_count = F.array_size("records")
    return parse_day_files(landed, "body").select(
        *FILE_COLUMNS,
        F.when(record_count.isNull(), "failed")
        .when(record_count == 0, "empty")
        .otherwise("ok")
        .alias("status"),
        F.coalesce(record_count, F.lit(0)).cast("bigint").alias("records_fetched"),
        matching_positions(lambda from_text: ~is_stray(from_text)).alias("kept"),
        matching_positions(F.isnull).alias("undated"),
        "body",
    )


def parse_kept_records(files: DataFrame) -> DataFrame:
    """Parse the output of `keep_requested_day` into day files with only the ``kept`` and ``undated`` records."""
    selected_records = F.transform(
        F.concat("kept", "undated"), lambda position: F.col("records")[position]
    )
    return (
        parse_day_files(files, "kept", "undated")
        .withColumn("records", selected_records)
        .drop("kept", "undated")
    )


def _extract_from_text(record: Column) -> Column:
    return as_string(F.try_variant_get(record, "$.from", "variant"))
