-- Only the tests that can fail on tables without null times, fuels or region ids are stated.
-- uses: dim_region, fct_half_hourly_intensity, fct_half_hourly_generation, check_intensity_range
WITH facts AS (
    SELECT 'fct_half_hourly_intensity' AS model, 'intensity_key' AS key_name, intensity_key AS key, grid_id, date_key
    FROM fct_half_hourly_intensity
    UNION ALL
    SELECT 'fct_half_hourly_generation', 'generation_key', generation_key, grid_id, date_key
    FROM fct_half_hourly_generation
),
offences(grid_id, model, test, column_name) AS (
    SELECT grid_id, 'stg_national_intensity', 'in_range', '' FROM check_intensity_range
    UNION ALL
    SELECT grid_id, 'dim_region', 'unique', unnest(['region_key', 'region_id'])
    FROM dim_region GROUP BY grid_id, region_key HAVING count(*) > 1
    UNION ALL
    SELECT grid_id, model, unnest(['unique', 'unique_combination']), unnest([key_name, ''])
    FROM facts GROUP BY grid_id, model, key_name, key HAVING count(*) > 1
    UNION ALL
    SELECT grid_id, model, 'not_null', 'date_key' FROM facts WHERE date_key IS NULL
)
SELECT grid_id,
       unnest(
           if(model = 'fct_half_hourly_generation', [], ['mart_daily_intensity', 'mart_forecast_accuracy'])
           || if(model LIKE '%intensity', [], ['mart_daily_generation_mix'])
       ) AS mart,
       model, test, column_name, count(*) AS failures
FROM offences
GROUP BY grid_id, model, test, column_name
