"""Tests that compare column expressions with plain Python reference results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from hashlib import md5, sha256
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridmart.functions import json_values, keys, periods
from gridmart.functions.fuels import fuel_category, fuel_type
from gridmart.functions.numbers import rounded_ratio, tenths


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, **columns):
        table = pa.table({name: list(column) for name, column in columns.items()})
        return (
            spark.createDataFrame(table)
            .select(expression)
            .toArrow()
            .column(0)
            .to_pylist()
        )

    return evaluate_expression


def test_timestamp_parsing_requires_exact_format(evaluate):
    def parse_with_python(text):
        try:
            timestamp = datetime.strptime(text, "%Y-%m-%dT%H:%MZ")
        except ValueError:
            return None
        return (
            timestamp if f"{timestamp.isoformat(timespec='minutes')}Z" == text else None
        )

    # The second timestamp falls in the session time zone's daylight saving gap.
    texts = [
        text[:position] + character + text[position + n_removed :]
        for text in ("2024-02-29T23:59Z", "2026-03-08T02:30Z")
        for position, character, n_removed in product(
            range(18), ["", *"0146-:TZz +\n٣"], (0, 1)
        )
    ]
    fields = [
        ("2026", "02026", "0000", "+2026"),
        ("-3", "-03"),
        ("-1", "-01", ""),
        ("T1", "T01", " 01", ""),
    ]
    suffixes = ("", ":2", ":02", ":2:3", ":2:3+1", ":2:3.4", "+01", ":2 ")
    texts += ["".join(parts) for parts in product(*fields, suffixes, ("Z", ""))]
    assert evaluate(periods.parse_period("text"), text=texts) == [
        parse_with_python(text) for text in texts
    ]
    day_starts = [parse_with_python(f"{text[:10]}T00:00Z") for text in texts]
    assert evaluate(periods.parse_date_prefix("text"), text=texts) == [
        day and day.date() for day in day_starts
    ]


def test_period_arithmetic(evaluate):
    period = periods.parse_period("text")
    texts = ["1969-12-31T23:45Z", "2026-03-08T02:29Z", "9999-12-31T00:30Z"]
    assert all(
        evaluate(
            periods.from_epoch_minute(periods.to_epoch_minute(period)) == period,
            text=texts,
        )
    )
    assert evaluate(periods.half_hour_slot(period), text=texts) == [47, 4, 1]
    assert evaluate(periods.is_weekend(period.cast("date")), text=texts) == [
        False,
        True,
        False,
    ]


def test_ratios_round_half_away_from_zero_exactly(evaluate):
    pairs = [
        (error * 100, actual)
        for error in range(-60, 61)
        for actual in (-160, 3, 8, 48, 160, 320)
    ]
    expected = [
        float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, b in pairs
    ]
    dividends, divisors = zip(*pairs, (1, 0))
    assert evaluate(rounded_ratio("a", "b", 2), a=dividends, b=divisors) == [
        *expected,
        None,
    ]


def test_percentages_convert_to_integer_tenths(evaluate):
    shares = [0.25, -0.25, 33.3, 99.94, 100.0, None]
    assert evaluate(tenths(F.col("share").cast("float")), share=shares) == [
        3,
        -3,
        333,
        999,
        1000,
        None,
    ]


def test_fuel_names_are_lowercased_and_trimmed_of_spaces_only(evaluate):
    fuels = ["  WIND ", "Gas", "solar\t", "wind\xa0", "MARÉE", ""]
    assert evaluate(fuel_type("fuel"), fuel=fuels) == [
        "wind",
        "gas",
        "solar\t",
        "wind\xa0",
        "marée",
        "",
    ]
    assert evaluate(fuel_category(fuel_type("fuel")), fuel=fuels) == [
        "renewable",
        "fossil",
        *["other"] * 4,
    ]


def test_keys_hash_columns_as_strings(evaluate):
    columns = {"grid": [7, None], "day": [date(2026, 3, 8)] * 2}
    hash_inputs = ["7-2026-03-08", f"{keys.NULL_PLACEHOLDER}-2026-03-08"]
    assert evaluate(keys.surrogate_key("grid", "day"), **columns) == [
        md5(text.encode()).hexdigest() for text in hash_inputs
    ]
    assert (
        evaluate(keys.date_key("day"), **columns)[0]
        == md5(b"2026-03-08 00:00:00").hexdigest()
    )
    assert (
        evaluate(keys.lake_key("grid", "day"), **columns)[0]
        == sha256(b"7||2026-03-08").hexdigest()
    )


def test_json_values_are_coerced_only_when_unambiguous(evaluate):
    cases = {
        "195": ("number", None, 195.0, 195),
        "195.0": ("number", None, 195.0, 195),
        "1.95e2": ("number", None, 195.0, 195),
        "195.5": ("number", None, 195.5, None),
        "2147483648": ("number", None, 2.0**31, None),
        "-2147483648": ("number", None, -(2.0**31), -(2**31)),
        "true": ("boolean", None, 1.0, 1),
        '"195"': ("string", "195", 195.0, 195),
        '"-19.5"': ("string", "-19.5", -19.5, None),
        **{
            f'"{text}"': ("string", text, None, None)
            for text in ("1e2", "NaN", " 7", "7d", "0x10", "true", "")
        },
        "null": ("null", None, None, None),
        "[1]": ("array", None, None, None),
        '{"a": 1}': ("object", None, None, None),
    }
    extractors = (
        json_values.json_type,
        json_values.as_string,
        json_values.as_number,
        json_values.as_integer,
    )
    extracted_struct = F.struct(
        *(extractor(F.parse_json("text")) for extractor in extractors)
    )
    assert (
        dict(
            zip(
                cases,
                (tuple(row.values()) for row in evaluate(extracted_struct, text=cases)),
            )
        )
        == cases
    )


def test_body_must_be_exactly_one_json_array(evaluate):
    invalid_bodies = [
        "",
        "{}",
        "null",
        "[1",
        "[1] oops",
        "[1]]",
        "[1],[2]",
        "[1],0]",
        "[1,]",
        "['a']",
        "[NaN]",
        '"[]"',
    ]
    sizes = evaluate(
        F.array_size(json_values.parse_json_array("body")),
        body=[" [ ] ", "[1,\n null]", *invalid_bodies],
    )
    assert sizes == [0, 2, *[None] * len(invalid_bodies)]
