-- uses: fct_half_hourly_intensity
WITH readings AS (
    SELECT *, count(intensity_index) OVER (PARTITION BY grid_id, period_date, region_id, intensity_index) AS alike
    FROM fct_half_hourly_intensity
)
SELECT md5(concat_ws('-', grid_id, period_date, region_id)) AS daily_intensity_key, date_key, region_key,
       grid_id, period_date, region_id, count(*) AS periods_count,
       avg(forecast_intensity) AS avg_forecast_intensity, avg(actual_intensity) AS avg_actual_intensity,
       min(actual_intensity) AS min_actual_intensity, max(actual_intensity) AS max_actual_intensity,
       ((count(actual_intensity) * 1000 + 24) // 48) / 10 AS actual_completeness_pct,
       first(intensity_index ORDER BY alike DESC, intensity_index) AS dominant_index
FROM readings
GROUP BY ALL
