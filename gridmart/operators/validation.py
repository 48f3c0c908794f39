"""Validate JSON records against their dataset's schema and sanitise the valid ones.

Each record is accepted or rejected as a whole: one invalid fuel entry or region rejects that half-hour record
without affecting others. Validation has three row-level steps: cast the record to the dataset's schema, which
drops unknown fields; coerce each leaf value, yielding null on failure; and derive the rejection reason from
the nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.domain import (
    DATASETS,
    GENERATION,
    INDEX_LABELS,
    INTENSITY,
    REGIONAL,
    Dataset,
)
from gridmart.functions.json_values import as_integer, as_number, as_string, is_missing
from gridmart.operators.frames import evaluate_once
from gridmart.operators.landing import explode_records, payload
from gridmart.sources.schemas import FILE_COLUMNS

# Strings are cast directly to binary, matching `as_string`. Numbers stay variants until they are coerced.
_INTENSITY_SCHEMA = "struct<forecast variant, actual variant, index binary>"
_MIX_SCHEMA = "array<struct<fuel binary, perc variant>>"
_REGIONS_SCHEMA = (
    "array<struct<regionid variant, dnoregion binary, shortname binary, "
    f"intensity {_INTENSITY_SCHEMA}, generationmix {_MIX_SCHEMA}>>"
)

# Name and schema of the dataset-specific field that records have in addition to "from" and "to".
CONTENT_FIELD = {
    INTENSITY: "intensity",
    GENERATION: "generationmix",
    REGIONAL: "regions",
}
_CONTENT_SCHEMA = {
    INTENSITY: _INTENSITY_SCHEMA,
    GENERATION: _MIX_SCHEMA,
    REGIONAL: _REGIONS_SCHEMA,
}


def build_record_schema(*datasets: Dataset) -> str:
    """Build a DDL schema of the datasets' declared fields, for use as the target of a variant cast."""
    content_fields = ", ".join(
        f"{CONTENT_FIELD[dataset]} {_CONTENT_SCHEMA[dataset]}" for dataset in datasets
    )
    return f"struct<from binary, to binary, {content_fields}>"


def validate_records(
    day_files: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Validate files from multiple datasets in one pass, returning one result per `explode_records` row.

    Valid records have ``is_valid`` set and sanitised values. Rejected records and unreadable files have a
    ``payload`` and a ``reason``, the first check to fail anywhere in the record. Timestamps are not parsed here.
    """
    records = explode_records(
        day_files.filter(F.col("dataset").isin([dataset.name for dataset in datasets]))
    )
    parsed = evaluate_once(
        records, shape=F.col("record").try_cast(build_record_schema(*datasets))
    )
    record_struct = F.col("shape")
    content_cols = {
        CONTENT_FIELD[dataset]: F.when(
            _is_dataset(dataset),
            _COERCERS[dataset](record_struct[CONTENT_FIELD[dataset]]),
        )
        for dataset in datasets
    }
    coerced = evaluate_once(
        parsed,
        from_text=as_string(record_struct["from"]),
        to_text=as_string(record_struct["to"]),
        **content_cols,
    )

    reason = (
        F.when(~F.col("is_readable"), "unreadable_file")
        .when(F.col("record_pos").isNull(), None)
        .when(record_struct.isNull(), "not_object")
        .when(F.col("from_text").isNull() | F.col("to_text").isNull(), "bad_period")
    )
    for dataset in datasets:
        reason = reason.when(
            _is_dataset(dataset), _VALIDATORS[dataset](F.col(CONTENT_FIELD[dataset]))
        )
    return coerced.withColumn("reason", reason).select(
        *FILE_COLUMNS,
        "is_readable",
        "record_pos",
        (F.col("record_pos").isNotNull() & F.col("reason").isNull()).alias("is_valid"),
        "reason",
        F.when(F.col("reason").isNotNull(), payload()).alias("payload"),
        "from_text",
        "to_text",
        *content_cols,
    )


def select_valid_records(validated: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a dataset's valid records as typed, nested columns without unknown fields."""
    return validated.filter(_is_dataset(dataset) & F.col("is_valid")).select(
        "file_id",
        "record_pos",
        "grid_id",
        "file_date",
        "from_text",
        "to_text",
        CONTENT_FIELD[dataset],
    )


def select_validation_results(validated: DataFrame, **values: Column) -> DataFrame:
    """Return one row per record with ``is_valid`` and the given values, which are null for rejected records."""
    masked_cols = [
        F.when(F.col("is_valid"), value).alias(name) for name, value in values.items()
    ]
    return validated.filter(F.col("record_pos") >= 0).select(
        "file_id", "record_pos", "is_valid", *masked_cols
    )


def aggregate_by_file(validated: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per file with ``is_readable``, ``records_total`` and any ``extra_aggs``."""
    return validated.groupBy(*FILE_COLUMNS, "is_readable").agg(
        F.count_if(F.col("record_pos") >= 0).alias("records_total"), *extra_aggs
    )


def _is_dataset(dataset: Dataset) -> Column:
    return F.col("dataset") == dataset.name


def _coerce_intensity(intensity: Column) -> Column:
    """Coerce the intensity fields. An invalid ``actual`` nulls the whole struct, since a null ``actual`` is allowed."""
    actual = as_integer(intensity["actual"])
    return F.when(
        is_missing(intensity["actual"]) | actual.isNotNull(),
        F.struct(
            as_integer(intensity["forecast"]).alias("forecast"),
            actual.alias("actual"),
            as_string(intensity["index"]).alias("index"),
        ),
    )


def _coerce_mix(mix: Column) -> Column:
    return F.transform(
        mix,
        lambda entry: F.struct(
            as_string(entry["fuel"]).alias("fuel"),
            as_number(entry["perc"]).alias("perc"),
        ),
    )


def _coerce_regions(regions: Column) -> Column:
    return F.transform(
        regions,
        lambda region: F.struct(
            as_integer(region["regionid"]).alias("regionid"),
            as_string(region["dnoregion"]).alias("dnoregion"),
            as_string(region["shortname"]).alias("shortname"),
            _coerce_intensity(region["intensity"]).alias("intensity"),
            _coerce_mix(region["generationmix"]).alias("generationmix"),
        ),
    )


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _is_valid_intensity(intensity: Column) -> Column:
    return intensity["forecast"].isNotNull() & intensity["index"].isin(*INDEX_LABELS)


def _is_valid_mix(mix: Column) -> Column:
    return F.forall(
        mix, lambda entry: entry["fuel"].isNotNull() & entry["perc"].between(0, 100)
    )


def _has_region_identifiers(region: Column) -> Column:
    return (
        region["regionid"].isNotNull()
        & region["dnoregion"].isNotNull()
        & region["shortname"].isNotNull()
    )


def _intensity_reject_reason(intensity: Column) -> Column:
    return F.when(_is_not_true(_is_valid_intensity(intensity)), "bad_intensity")


def _mix_reject_reason(mix: Column) -> Column:
    return F.when(_is_not_true(_is_valid_mix(mix)), "bad_mix")


def _regions_reject_reason(regions: Column) -> Column:
    return (
        F.when(_is_not_true(F.forall(regions, _has_region_identifiers)), "bad_region")
        .when(
            _is_not_true(F.forall(regions["intensity"], _is_valid_intensity)),
            "bad_intensity",
        )
        .when(
            _is_not_true(F.forall(regions["generationmix"], _is_valid_mix)), "bad_mix"
        )
    )


_COERCERS = {
    INTENSITY: _coerce_intensity,
    GENERATION: _coerce_mix,
    REGIONAL: _coerce_regions,
}
_VALIDATORS = {
    INTENSITY: _intensity_reject_reason,
    GENERATION: _mix_reject_reason,
    REGIONAL: _regions_reject_reason,
}
