-- Every tested cell becomes a row of model, column and value, so that each kind of test is stated once.
-- A column named '' stands for a test of the whole row.
-- uses: dim_date, dim_fuel, dim_region, mart_daily_intensity, mart_daily_generation_mix, mart_forecast_accuracy
-- uses: check_intensity_range
WITH tested(model, cells) AS (
    SELECT 'raw_national_intensity', MAP {'from_date': from_date, 'to_date': to_date} FROM raw_national_intensity
    UNION ALL
    SELECT 'raw_generation', MAP {'from_date': from_date, 'to_date': to_date, 'fuel': fuel} FROM raw_generation
    UNION ALL
    SELECT 'raw_regional', MAP {'from_date': from_date, 'to_date': to_date, 'fuel': fuel, 'regionid': regionid::TEXT}
    FROM raw_regional
    UNION ALL
    SELECT 'stg_national_intensity', MAP {'': id::TEXT} FROM check_intensity_range
    UNION ALL
    SELECT 'dim_date', MAP {'date_key': date_key, 'full_date': full_date::TEXT} FROM dim_date
    UNION ALL
    SELECT 'dim_fuel', MAP {'fuel_key': fuel_key, 'fuel_type': fuel_type, 'fuel_category': fuel_category} FROM dim_fuel
    UNION ALL
    SELECT 'dim_region', MAP {'region_key': region_key, 'region_id': grid_id || '/' || region_id} FROM dim_region
    UNION ALL
    SELECT 'fct_half_hourly_intensity', MAP {
        'intensity_key': intensity_key, 'date_key': date_key, 'region_key': region_key,
        'period_from': period_from::TEXT, 'region_id': region_id::TEXT, '': (grid_id, period_from, region_id)::TEXT
    } FROM fct_half_hourly_intensity
    UNION ALL
    SELECT 'fct_half_hourly_generation', MAP {
        'generation_key': generation_key, 'date_key': date_key, 'region_key': region_key, 'fuel_key': fuel_key,
        'period_from': period_from::TEXT, 'fuel_type': fuel_type, '': (grid_id, period_from, region_id, fuel_type)::TEXT
    } FROM fct_half_hourly_generation
    UNION ALL
    SELECT 'mart_daily_intensity', MAP {
        'daily_intensity_key': daily_intensity_key, 'period_date': period_date::TEXT, 'region_id': region_id::TEXT
    } FROM mart_daily_intensity
    UNION ALL
    SELECT 'mart_daily_generation_mix', MAP {
        'daily_generation_key': daily_generation_key, 'period_date': period_date::TEXT, 'fuel_type': fuel_type
    } FROM mart_daily_generation_mix
    UNION ALL
    SELECT 'mart_forecast_accuracy', MAP {
        'forecast_accuracy_key': forecast_accuracy_key, 'period_date': period_date::TEXT
    } FROM mart_forecast_accuracy
),
cell_values AS (
    SELECT model, column_name, value, count(*) AS n
    FROM (SELECT model, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS value FROM tested)
    GROUP BY ALL
),
suite(model, tests, column_names) AS (
    VALUES ('raw_national_intensity', ['not_null'], ['from_date', 'to_date']),
           ('raw_generation', ['not_null'], ['from_date', 'to_date', 'fuel']),
           ('raw_regional', ['not_null'], ['from_date', 'to_date', 'fuel', 'regionid']),
           ('stg_national_intensity', ['in_range'], ['']),
           ('dim_date', ['unique', 'not_null'], ['date_key', 'full_date']),
           ('dim_fuel', ['unique', 'not_null'], ['fuel_key', 'fuel_type']),
           ('dim_fuel', ['accepted_values'], ['fuel_category']),
           ('dim_region', ['unique', 'not_null'], ['region_key', 'region_id']),
           ('fct_half_hourly_intensity', ['unique', 'not_null'], ['intensity_key']),
           ('fct_half_hourly_intensity', ['relationships', 'not_null'], ['date_key', 'region_key']),
           ('fct_half_hourly_intensity', ['not_null'], ['period_from', 'region_id']),
           ('fct_half_hourly_intensity', ['unique_combination'], ['']),
           ('fct_half_hourly_generation', ['unique', 'not_null'], ['generation_key']),
           ('fct_half_hourly_generation', ['relationships', 'not_null'], ['date_key', 'region_key', 'fuel_key']),
           ('fct_half_hourly_generation', ['not_null'], ['period_from', 'fuel_type']),
           ('fct_half_hourly_generation', ['unique_combination'], ['']),
           ('mart_daily_intensity', ['unique', 'not_null'], ['daily_intensity_key']),
           ('mart_daily_intensity', ['not_null'], ['period_date', 'region_id']),
           ('mart_daily_generation_mix', ['unique', 'not_null'], ['daily_generation_key']),
           ('mart_daily_generation_mix', ['not_null'], ['period_date', 'fuel_type']),
           ('mart_forecast_accuracy', ['unique', 'not_null'], ['forecast_accuracy_key']),
           ('mart_forecast_accuracy', ['not_null'], ['period_date'])
),
declared AS (
    SELECT model, unnest(tests) AS test, column_name FROM (SELECT *, unnest(column_names) AS column_name FROM suite)
),
offences AS (
    SELECT model, test, column_name,
           CASE WHEN test = 'not_null' THEN if(value IS NULL, n, 0)
                WHEN value IS NULL THEN 0
                WHEN test = 'in_range' THEN n
                WHEN test = 'accepted_values' THEN (value NOT IN ('renewable', 'fossil', 'other'))::INT
                WHEN test = 'relationships' THEN if(in_dimension, 0, n)
                ELSE (n > 1)::INT END AS failures
    FROM declared
    LEFT JOIN (
        SELECT *, bool_or(model LIKE 'dim%') OVER (PARTITION BY column_name, value) AS in_dimension FROM cell_values
    ) USING (model, column_name)
)
SELECT model, test, column_name, coalesce(sum(failures), 0)::BIGINT AS failures,
       coalesce(sum(failures), 0) = 0 AS passed
FROM offences
GROUP BY ALL
