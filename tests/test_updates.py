"""Tests for post-load updates: refreshing the generation mix mart and merging late-arriving actuals."""

from __future__ import annotations

from gridmart.domain import INTENSITY
from gridmart.operators.conform import conform
from gridmart.operators.history import merge_actuals
from gridmart.operators.readings import national_readings
from gridmart.plans.refresh import national_mix_mart, rebuild_mart, refresh_mart
from tests.support.rows import (
    DAY,
    NEXT_DAY,
    slot_timestamp,
    create_dataframe,
    generation,
    national,
    staged,
    values,
)


def test_refresh_is_idempotent_and_rewrites_only_loaded_days(spark, tmp_path):
    mart = national_mix_mart(spark, str(tmp_path))
    rebuild_mart(
        mart,
        create_dataframe(
            "raw_generation",
            [
                generation(slot_timestamp(0)),
                generation(slot_timestamp(0), grid_id=2),
                generation(slot_timestamp(48)),
            ],
        ),
    )
    next_day_files = mart.read({NEXT_DAY}).inputFiles()
    for _ in range(2):
        refresh_mart(
            mart,
            create_dataframe(
                "staged_generation",
                [staged(slot_timestamp(0)), staged(slot_timestamp(48))],
            ),
        )
        assert values(
            mart.read(), "grid_id", "period_date", "fuel_type", "refreshed"
        ) == [
            (1, DAY, "gas", True),
            (1, NEXT_DAY, "wind", False),
            (2, DAY, "wind", False),
        ]
    assert mart.read({NEXT_DAY}).inputFiles() == next_day_files

    refresh_mart(
        mart,
        create_dataframe("staged_generation", [staged(slot_timestamp(0), NEXT_DAY)]),
    )
    assert mart.read(
        {NEXT_DAY}
    ).isEmpty(), "a file of nothing but strays replaces its day by no rows"


def test_merge_actuals_is_idempotent(spark):
    loaded_df = create_dataframe(
        INTENSITY.raw_table,
        [national(slot_timestamp(0), 1, None), national(slot_timestamp(1), 2, 5)],
    )
    refetched_df = create_dataframe(
        INTENSITY.staged_table,
        [
            staged(slot_timestamp(0)),
            staged(slot_timestamp(1), intensity_actual=None),
            staged(slot_timestamp(2)),
        ],
    )
    columns = ("forecast_intensity", "actual_intensity", "action")

    first_merge_df = merge_actuals(
        national_readings(conform(loaded_df, INTENSITY)), refetched_df
    )
    assert values(first_merge_df, *columns) == [
        (1, 210, "updated"),
        (2, 5, "unchanged"),
        (200, 210, "inserted"),
    ]
    second_merge_df = merge_actuals(first_merge_df, refetched_df)
    assert values(second_merge_df, *columns) == [
        (1, 210, "unchanged"),
        (2, 5, "unchanged"),
        (200, 210, "unchanged"),
    ]
