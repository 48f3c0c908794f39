-- uses: raw_rows, mart_daily_intensity, mart_forecast_accuracy, mart_daily_generation_mix
WITH bad_regions AS (
    SELECT grid_id FROM (SELECT DISTINCT grid_id, regionid, dnoregion, shortname FROM raw_regional)
    GROUP BY grid_id, regionid HAVING regionid = 0 OR count(*) > 1
),
bad_intensity AS (
    SELECT grid_id FROM bad_regions
    UNION SELECT grid_id FROM raw_national_intensity
          WHERE least(forecast, actual) < 0 OR greatest(forecast, actual) > 1000
    UNION SELECT grid_id FROM fct_half_hourly_intensity
          GROUP BY grid_id, period_from, region_id
          HAVING count(*) > 1 OR year(period_from) NOT BETWEEN 2022 AND 2026
),
bad_generation AS (
    SELECT grid_id FROM bad_regions
    UNION SELECT grid_id FROM fct_half_hourly_generation
          GROUP BY grid_id, period_from, region_id, fuel_type
          HAVING count(*) > 1 OR year(period_from) NOT BETWEEN 2022 AND 2026
),
decisions AS (
    SELECT grid_id,
           unnest(['mart_daily_intensity', 'mart_forecast_accuracy', 'mart_daily_generation_mix']) AS mart,
           unnest([intensity_held, intensity_held, generation_held]) AS is_held
    FROM (
        SELECT grid_id, grid_id IN (FROM bad_intensity) AS intensity_held,
               grid_id IN (FROM bad_generation) AS generation_held
        FROM (SELECT DISTINCT grid_id FROM raw_rows)
    )
),
sizes AS (
    SELECT grid_id, 'mart_daily_intensity' AS mart, count(*) AS n FROM mart_daily_intensity GROUP BY grid_id
    UNION ALL SELECT grid_id, 'mart_forecast_accuracy', count(*) FROM mart_forecast_accuracy GROUP BY grid_id
    UNION ALL SELECT grid_id, 'mart_daily_generation_mix', count(*) FROM mart_daily_generation_mix GROUP BY grid_id
)
SELECT grid_id, mart, if(is_held, 'held', 'published') AS status, if(is_held, 0, coalesce(n, 0)) AS row_count
FROM decisions LEFT JOIN sizes USING (grid_id, mart)
