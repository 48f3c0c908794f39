"""Declared schemas. Types are never inferred, so they stay consistent even when a day's values are all null."""

from __future__ import annotations

from gridmart.domain import DATASETS, GENERATION, INTENSITY, REGIONAL

FILE_COLUMNS = ("file_id", "grid_id", "dataset", "file_date")
FILE_FIELDS = "file_id bigint, grid_id bigint, dataset string, file_date date"

LANDED_FILES = f"{FILE_FIELDS}, fetched_at timestamp_ntz, body string"
BACKFILL_REQUESTS = "request_id bigint, grid_id bigint, from_date date, to_date date, requested_at timestamp_ntz"

RAW_ZONE = f"{FILE_FIELDS}, status string, records_fetched bigint, kept array<int>, undated array<int>, body string"
REJECTS = (
    "file_id bigint, record_pos int, grid_id bigint, dataset string, file_date date, "
    "reason string, payload string"
)

_INTENSITY_TYPE = "struct<forecast int, actual int, index string>"
_MIX_TYPE = "array<struct<fuel string, perc double>>"
_REGION_TYPE = f"struct<regionid int, dnoregion string, shortname string, intensity {_INTENSITY_TYPE}, generationmix {_MIX_TYPE}>"
_RECORD_FIELDS = "file_id bigint, record_pos int, grid_id bigint, file_date date, from_text string, to_text string"
VALIDATED = {
    INTENSITY: f"{_RECORD_FIELDS}, intensity {_INTENSITY_TYPE}",
    GENERATION: f"{_RECORD_FIELDS}, generationmix {_MIX_TYPE}",
    REGIONAL: f"{_RECORD_FIELDS}, regions array<{_REGION_TYPE}>",
}

# Array positions of a flattened row in its source JSON document, from outermost to innermost.
POSITION_COLUMNS = {
    INTENSITY: ("record_pos",),
    GENERATION: ("record_pos", "fuel_pos"),
    REGIONAL: ("record_pos", "region_pos", "fuel_pos"),
}

_STAGED_FIELDS = "grid_id bigint, file_date date, from_text string, to_text string"
STAGED = {
    INTENSITY: f"{_STAGED_FIELDS}, intensity_forecast bigint, intensity_actual bigint, intensity_index string",
    GENERATION: f"{_STAGED_FIELDS}, fuel string, perc double",
    REGIONAL: (
        f"{_STAGED_FIELDS}, regionid bigint, dnoregion string, shortname string, "
        "intensity_forecast bigint, intensity_index string, fuel string, percentage double"
    ),
}

# Maps staged columns to their names in the Parquet files, which use JSON field paths.
STAGED_FILE_COLUMN_NAMES = {
    "from_text": "from",
    "to_text": "to",
    "intensity_forecast": "intensity.forecast",
    "intensity_actual": "intensity.actual",
    "intensity_index": "intensity.index",
}

_RAW_FIELDS = "id bigint, grid_id bigint, from_date string, to_date string"
RAW = {
    INTENSITY: f"{_RAW_FIELDS}, forecast int, actual int, intensity_index string, loaded_at timestamp_ntz",
    GENERATION: f"{_RAW_FIELDS}, fuel string, perc float, loaded_at timestamp_ntz",
    REGIONAL: (
        f"{_RAW_FIELDS}, regionid bigint, dnoregion string, shortname string, forecast int, "
        "intensity_index string, fuel string, perc float, loaded_at timestamp_ntz"
    ),
}

LOAD_LOG = (
    "raw_table string, grid_id bigint, file_date date, status string, strays_skipped bigint, "
    "rows_deleted bigint, rows_inserted bigint, forecast_sum bigint, perc_sum double"
)

INPUT_TABLES = {
    "landed_files": LANDED_FILES,
    "backfill_requests": BACKFILL_REQUESTS,
    **{dataset.staged_table: STAGED[dataset] for dataset in DATASETS},
    **{dataset.raw_table: RAW[dataset] for dataset in DATASETS},
}

_PERIOD_FIELDS = "grid_id bigint, period_from timestamp_ntz, period_to timestamp_ntz, period_date date, region_id bigint"
_REGION_DAY_FIELDS = "grid_id bigint, period_date date, region_id bigint"
MODELS = {
    "dim_date": (
        "date_key string, full_date date, day_of_week int, day_name string, day_of_month int, "
        "month_number int, month_name string, quarter int, year int, is_weekend boolean"
    ),
    "dim_fuel": "fuel_key string, fuel_type string, fuel_category string",
    "dim_region": "region_key string, grid_id bigint, region_id bigint, dno_region string, region_shortname string",
    "fct_half_hourly_intensity": (
        f"intensity_key string, date_key string, region_key string, {_PERIOD_FIELDS}, "
        "forecast_intensity int, actual_intensity int, intensity_index string"
    ),
    "fct_half_hourly_generation": (
        f"generation_key string, date_key string, region_key string, fuel_key string, {_PERIOD_FIELDS}, "
        "fuel_type string, fuel_percentage float"
    ),
    "mart_daily_intensity": (
        f"daily_intensity_key string, date_key string, region_key string, {_REGION_DAY_FIELDS}, "
        "periods_count bigint, avg_forecast_intensity double, avg_actual_intensity double, "
        "min_actual_intensity int, max_actual_intensity int, actual_completeness_pct double, "
        "dominant_index string"
    ),
    "mart_forecast_accuracy": (
        f"forecast_accuracy_key string, date_key string, region_key string, {_REGION_DAY_FIELDS}, "
        "periods_with_actual bigint, avg_error double, avg_pct_error double, pct_accurate double, pct_off double"
    ),
    "mart_daily_generation_mix": (
        f"daily_generation_key string, date_key string, region_key string, fuel_key string, {_REGION_DAY_FIELDS}, "
        "fuel_type string, avg_percentage double, median_percentage double, min_percentage float, "
        "max_percentage float, periods_count bigint, fuel_category string"
    ),
}

LAKE_DAILY_INTENSITY = (
    f"{_REGION_DAY_FIELDS}, periods_count bigint, avg_forecast_intensity double, avg_actual_intensity double, "
    "min_actual_intensity bigint, max_actual_intensity bigint, actual_completeness_pct double, "
    "sk_daily_intensity string"
)
MART_EQUIVALENCE = (
    "grid_id bigint, window_from date, window_to date, equal_days bigint, differing_days bigint, "
    "only_warehouse bigint, only_lake bigint, is_equivalent boolean"
)
MART_COMPARISON = (
    f"mart string, {_REGION_DAY_FIELDS}, fuel_type string, status string, lake_periods bigint, warehouse_periods bigint, "
    "lake_value double, warehouse_value double"
)
IMPORT_REPORT = (
    "grid_id bigint, dataset string, file_date date, status string, row_count bigint, stray_rows bigint, "
    "forecast_sum bigint, actual_sum bigint, perc_sum double"
)
TEST_FAILURES = (
    "model string, test string, column_name string, grid_id bigint, failures bigint"
)
