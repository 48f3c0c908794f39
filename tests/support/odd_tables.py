"""Small synthetic input tables with deliberately corrupted values that still conform to their schemas."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from gridmart.domain import DATASETS, GENERATION, INDEX_LABELS, INTENSITY
from tests.support import rows
from tests.support.rows import slot_timestamp

# Grids 1 and 2 are clean so that some marts get published. Grid 2's data ends early, and grid 5 has only regional raw data.
_DATES_BY_GRID = {
    1: [date(2026, 3, 30), date(2026, 3, 31)],
    2: [date(2026, 3, 8)],
    3: [date(2026, 3, 25), date(2026, 3, 26), date(2026, 3, 29), date(2026, 3, 31)],
    -4: [date(2021, 12, 31), date(2022, 1, 1), date(2026, 3, 31), date(2027, 1, 1)],
    5: [date(2026, 3, 30)],
}
_BAD_TIMESTAMPS = [
    *(
        "",
        "n/a",
        "2026-02-30T10:00Z",
        "2026-03-31T25:00Z",
        "2026-03-31T24:00Z",
        "2026-03-31 10:00Z",
    ),
    *(
        "2026-03-31T10:00",
        "2026-03-31T10:00:00Z",
        " 2026-03-31T10:00Z",
        "2026-03-31T10:00Z\n",
        "2026-3-31T10:00Z",
    ),
]
_BAD_INTENSITIES = [None, None, 0, -1, 1000, 1001, 9999, 2**31 - 1, -(2**31)]
_BAD_LABELS = [None, "", "High", "high ", "unknown"]
_BAD_FUELS = [
    " WIND ",
    "Wind",
    "solar\t",
    "wind\xa0",
    "",
    "MARÉE",
    "marée",
    "peat",
    "coal",
    "other",
]
_BAD_SHARES = [None, float("nan"), 0.0, -3.5, 250.0]
_BAD_JSON_VALUES = [
    None,
    True,
    "12",
    "12.0",
    "12.5",
    "1e2",
    "NaN",
    " 7",
    12.0,
    12.5,
    -1,
    101,
    2**31,
    "",
    "low",
    [],
    {},
    [1],
]
_BAD_BODIES = [
    "",
    "[]",
    " [ ] ",
    '[{"from": "2026',
    '{"error": "busy"}',
    "<html></html>",
    "[1] oops",
    "null",
    "[],[]",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    tables: dict[str, list[dict]] = {}
    for grid, days in _DATES_BY_GRID.items():
        for name, row in _GridDataGenerator(
            grid, Random(f"{seed}/{grid}"), 0.0 if grid in (1, 2) else 0.08
        ).rows(days):
            tables.setdefault(name, []).append(row | {"grid_id": grid})
    for table in tables.values():
        Random(seed).shuffle(table)
    return tables


class _GridDataGenerator:
    def __init__(self, grid: int, rng: Random, corruption_rate: float):
        self.grid = grid
        self.random = rng
        self.dirt = corruption_rate

    def rows(self, days):
        for day in days:
            yield from self.raw_rows(day)
        for day in (days[-1], days[-1] + timedelta(days=1)):
            yield from self.staged_rows(day)
        for offset in (0, 1, 3, 4, 20):
            for dataset in DATASETS:
                day = date(2026, 4, 1) - timedelta(days=offset)
                if self.grid != 2 and not self.happens(2):
                    yield "landed_files", rows.landed_file_row(
                        dataset, self.body(dataset, day), day
                    )
        for i in range(5):
            start, end = (
                self.maybe(days[-1] + timedelta(self.random.randint(-30, 5)), [None], 3)
                for _ in range(2)
            )
            request = {
                "request_id": self.grid * 10 + i,
                "requested_at": datetime(2026, 4, 3),
            }
            yield "backfill_requests", request | {"from_date": start, "to_date": end}

    def happens(self, weight=1.0):
        return self.random.random() < self.dirt * weight

    def maybe(self, clean_value, bad_values, weight=1.0):
        return self.random.choice(bad_values) if self.happens(weight) else clean_value

    def times(self, day, slots):
        for slot in slots:
            for _ in range(self.maybe(1, [0, 2, 3])):
                yield self.maybe(
                    slot_timestamp(slot + self.maybe(0, [0.5, 0.1], 0.5), day),
                    _BAD_TIMESTAMPS,
                    0.5,
                )

    def mix(self):
        wind = self.random.randint(0, 600)
        gas = self.random.randint(0, 400)
        for fuel, per_mille in (
            ("wind", wind),
            ("gas", gas),
            ("nuclear", 1000 - wind - gas),
        ):
            yield self.maybe(fuel, _BAD_FUELS), per_mille / 10

    def raw_rows(self, day):
        def common_fields(time):
            load_ts = datetime(day.year, day.month, day.day, 2) + timedelta(days=1)
            edge_case_ts = [
                None,
                *(load_ts + timedelta(hours=48, microseconds=us) for us in (0, 1)),
                load_ts - timedelta(3),
            ]
            label = self.maybe(
                self.random.choices(INDEX_LABELS, [1, 1, 1, 12, 12])[0],
                _BAD_LABELS,
                0.5,
            )
            to_date = self.maybe(time, _BAD_TIMESTAMPS)
            loaded_at = self.maybe(load_ts, edge_case_ts)
            return {
                "to_date": to_date,
                "loaded_at": loaded_at,
                "intensity_index": label,
            }

        def sample_intensity(weight):
            return self.maybe(self.random.randint(100, 190), _BAD_INTENSITIES, weight)

        if self.grid != 5:
            for time in self.times(day, range(48)):
                yield "raw_national_intensity", rows.national(
                    time,
                    sample_intensity(1),
                    sample_intensity(3),
                    **common_fields(time),
                )
            for time in self.times(day, range(48)):
                for fuel, share in self.mix():
                    yield "raw_generation", rows.generation(
                        time,
                        fuel,
                        self.maybe(share, _BAD_SHARES),
                        **common_fields(time),
                    )
        for region in (1, 2, 0, 2**40) if self.dirt else (1, 2, 3):
            for time in self.times(day, (*range(5), *range(43, 48))):
                forecast = 70 if region > 1 else sample_intensity(1)
                for fuel, share in self.mix():
                    fields = dict(
                        forecast=self.maybe(forecast, [None, 71]),
                        shortname=self.maybe("Hills", [None, "Île"]),
                    )
                    share = self.maybe(share, _BAD_SHARES)
                    yield "raw_regional", rows.regional(
                        time,
                        fuel,
                        share,
                        regionid=region,
                        **fields,
                        **common_fields(time),
                    )

    def staged_rows(self, day):
        for dataset in DATASETS:
            for time in self.times(day, self.maybe(range(-1, 6), [[-1], []], 3)):
                for fuel, share in list(self.mix())[: 1 if dataset == INTENSITY else 3]:
                    fields = {
                        "intensity_forecast": self.maybe(
                            self.random.randint(100, 190), [2**31, 2**31 - 1], 0.3
                        ),
                        "intensity_actual": self.maybe(
                            self.random.randint(100, 190), [None, None, -(2**31) - 1], 2
                        ),
                    }
                    yield dataset.staged_table, rows.staged(
                        time, day, fuel=fuel, perc=share, percentage=share, **fields
                    )

    def body(self, dataset, day):
        records = []
        for time in self.times(
            day, range(-1, 48 if dataset == INTENSITY and not self.dirt else 7)
        ):
            if dataset == INTENSITY:
                record = rows.intensity_record(
                    time, forecast=self.random.randint(50, 300)
                )
            elif dataset == GENERATION:
                record = rows.generation_mix_record(time, **dict(self.mix()))
            else:
                revised = {
                    "forecast": self.random.randint(50, 300),
                    "actual": 3,
                    "index": "high",
                }
                record = rows.regional_record(
                    *map(rows.region, (1, 2)),
                    rows.region(2, intensity=revised),
                    time=time,
                )
            records.append(self.corrupt(record))
        payload = json.dumps(records, indent=self.random.choice([None, 1]))
        if self.happens(4):
            payload = payload.replace('"to":', '"to": 5, "to":', 1).replace(
                '"from":', '"from": "n/a", "from":', 2
            )
        return self.maybe(payload, _BAD_BODIES, 3)

    def corrupt(self, value):
        if self.happens(0.25):
            return self.random.choice(_BAD_JSON_VALUES)
        if isinstance(value, list):
            return self.maybe([self.corrupt(item) for item in value], [[]])
        if isinstance(value, dict):
            extra = self.maybe(
                {},
                [
                    {"note": {"a.b": [[[[[[[{"deep": 1.5}]]]]]]]}},
                    {"From": 1},
                    {"": None},
                ],
                0.5,
            )
            return {
                name: self.corrupt(member)
                for name, member in value.items()
                if not self.happens(0.1)
            } | extra
        return value
