-- uses: warehouse_build, stg_national_intensity, stg_generation, stg_regional, dim_region
WITH bad_regions AS (
    SELECT grid_id FROM dim_region GROUP BY grid_id, region_id HAVING count(*) > 1
),
out_of_range AS (
    SELECT grid_id FROM raw_national_intensity WHERE least(forecast, actual) < 0 OR greatest(forecast, actual) > 1000
),
rows_of_models AS (
    SELECT 'stg_national_intensity' AS model, to_json(own) AS content FROM stg_national_intensity AS own
    UNION ALL SELECT 'stg_generation', to_json(own) FROM stg_generation AS own
    UNION ALL SELECT 'stg_regional', to_json(own) FROM stg_regional AS own
    UNION ALL SELECT 'dim_date', to_json(own) FROM dim_date AS own
    UNION ALL SELECT 'dim_fuel', to_json(own) FROM dim_fuel AS own
    UNION ALL SELECT 'dim_region', to_json(own) FROM dim_region AS own
    UNION ALL SELECT 'fct_half_hourly_intensity', to_json(own) FROM fct_half_hourly_intensity AS own
    UNION ALL SELECT 'fct_half_hourly_generation', to_json(own) FROM fct_half_hourly_generation AS own
    UNION ALL SELECT 'mart_daily_intensity', to_json(own) FROM mart_daily_intensity AS own
    UNION ALL SELECT 'mart_forecast_accuracy', to_json(own) FROM mart_forecast_accuracy AS own
    UNION ALL SELECT 'mart_daily_generation_mix', to_json(own) FROM mart_daily_generation_mix AS own
),
held AS (
    SELECT mart AS model, grid_id FROM warehouse_build WHERE status = 'held'
    UNION SELECT unnest(['fct_half_hourly_intensity', 'fct_half_hourly_generation']), grid_id FROM bad_regions
    UNION SELECT 'fct_half_hourly_intensity', grid_id FROM out_of_range
),
figures AS (
    SELECT model, count(*) AS n_rows, count(DISTINCT grid_id) AS n_grids, min(day) AS first_date, max(day) AS last_date
    FROM (
        SELECT model, (content ->> 'grid_id')::BIGINT AS grid_id,
               coalesce(content ->> 'period_date', content ->> 'full_date')::DATE AS day
        FROM rows_of_models
    ) ANTI JOIN held USING (model, grid_id)
    GROUP BY model
)
SELECT model, CASE model[:3] WHEN 'stg' THEN 'staging' WHEN 'mar' THEN 'marts' ELSE 'core' END AS layer,
       if(layer = 'staging', 'view', 'table') AS kind, array_to_string(list_sort(names), ',') AS column_names,
       coalesce(n_rows, 0) AS row_count, if('grid_id' IN names, coalesce(n_grids, 0), NULL) AS grid_count,
       first_date, last_date
FROM (SELECT model, json_keys(any_value(content)) AS names FROM rows_of_models GROUP BY model)
LEFT JOIN figures USING (model)
