"""Tests for record validation and flattening."""

from __future__ import annotations

import json

import pytest

from gridmart.domain import GENERATION, INTENSITY, REGIONAL
from gridmart.operators.landing import parse_day_files
from gridmart.operators.schema_drift import profile_json_paths
from gridmart.operators.validation import validate_records, select_valid_records
from gridmart.queries.definitions import get_definition
from gridmart.queries.intake.zones import quarantine_rejected_records
from tests.support.compare import run_sql
from tests.support.rows import (
    slot_timestamp,
    create_dataframe,
    intensity_record,
    landed_file_row,
    generation_mix_record,
    region,
    regional_record,
    values,
)

REJECTION_REASON_CASES = {
    INTENSITY: [
        (intensity_record(), None),
        (intensity_record(actual=None), None),
        (intensity_record("whenever", forecast="-5"), None),
        (intensity_record(index="Low"), "bad_intensity"),
        (intensity_record(forecast=None), "bad_intensity"),
        (intensity_record(actual=1.5), "bad_intensity"),
        ({"from": slot_timestamp(0), "to": slot_timestamp(1)}, "bad_intensity"),
        ({"from": 20260330, "to": slot_timestamp(1)}, "bad_period"),
        ([intensity_record()], "not_object"),
        (None, "not_object"),
    ],
    GENERATION: [
        (generation_mix_record(wind=0, gas=100), None),
        (generation_mix_record(), None),
        (generation_mix_record(wind=50, gas=100.1), "bad_mix"),
        (generation_mix_record(wind=-0.1), "bad_mix"),
        (generation_mix_record() | {"generationmix": [None]}, "bad_mix"),
        (
            generation_mix_record() | {"generationmix": {"fuel": "gas", "perc": 1}},
            "bad_mix",
        ),
    ],
    REGIONAL: [
        (regional_record(region(1), region("2", generationmix=[])), None),
        (regional_record(), None),
        (
            regional_record(region(), region(generationmix=[{"fuel": 1, "perc": 1}])),
            "bad_mix",
        ),
        (
            regional_record(region(generationmix=None), region(intensity=3)),
            "bad_intensity",
        ),
        (regional_record(region(intensity=None), region(shortname=7)), "bad_region"),
        (regional_record(region(), "Hills"), "bad_region"),
        (regional_record("Hills") | {"to": None}, "bad_period"),
    ],
}


def parse_and_validate(dataset, body):
    return validate_records(
        parse_day_files(
            create_dataframe("landed_files", [landed_file_row(dataset, body)])
        )
    )


@pytest.mark.parametrize(
    "dataset", REJECTION_REASON_CASES, ids=lambda dataset: dataset.name
)
def test_validation_rejects_entire_record_with_first_failure_reason(spark, dataset):
    records, reasons = zip(*REJECTION_REASON_CASES[dataset])
    expected = [
        (position, reason is None, reason) for position, reason in enumerate(reasons)
    ]
    assert (
        values(parse_and_validate(dataset, records), "record_pos", "is_valid", "reason")
        == expected
    )


def test_valid_records_are_cast_to_schema_and_unknown_fields_are_dropped(spark):
    body = '[{"from": "a", "to": "b", "note": 1, "intensity": {"index": 5, "forecast": "9.0", "index": "low", "x": 1}}]'
    (record,) = (
        select_valid_records(parse_and_validate(INTENSITY, body), INTENSITY)
        .toArrow()
        .to_pylist()
    )
    assert "note" not in record
    assert record["intensity"] == {"forecast": 9, "actual": None, "index": "low"}


def test_quarantine_contains_all_rejected_records_with_original_payloads(
    spark, odd_dir
):
    def normalize_records(arrow_table):
        def parse_payload(row):
            return (
                row
                if row["record_pos"] < 0
                else row | {"payload": json.loads(row["payload"] or "null")}
            )

        return sorted(
            map(parse_payload, arrow_table.to_pylist()),
            key=lambda row: (row["file_id"], row["record_pos"]),
        )

    expected = normalize_records(run_sql(get_definition("rejected_records"), odd_dir))
    assert len({row["reason"] for row in expected}) == 6
    assert (
        normalize_records(quarantine_rejected_records(spark, odd_dir).toArrow())
        == expected
    )


def test_schema_drift_distinguishes_records_by_field_names_and_types_only(scratch):
    long_text = json.dumps('"\n' * 50_000)
    json_values = [
        r'"x\\"',
        r'"b\": 2"',
        long_text,
        '"Infinity"',
        "1e999",
        "-1.5e-9",
        "7",
        "true",
        "null",
        "",
    ]
    records = [
        rf'{{"a {key_suffix}\":": [{json_value}]}}'
        for key_suffix in (1, 2)
        for json_value in json_values
    ]
    landed_df = create_dataframe(
        "landed_files", [landed_file_row(INTENSITY, f"[{','.join(records)}]")]
    )
    paths_df = profile_json_paths(parse_day_files(landed_df), scratch)
    assert values(
        paths_df.filter("path like '%[]'"), "path", "json_type", "value_count"
    ) == [
        (f'$.a {key_suffix}":[]', *type_count)
        for key_suffix in (1, 2)
        for type_count in [("boolean", 1), ("null", 1), ("number", 3), ("string", 4)]
    ]
