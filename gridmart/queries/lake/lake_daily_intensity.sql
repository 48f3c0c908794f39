-- uses: staged_periods
SELECT grid_id, period_from::DATE AS period_date, 0::BIGINT AS region_id, count(*) AS periods_count,
       avg(intensity_forecast) AS avg_forecast_intensity, avg(intensity_actual) AS avg_actual_intensity,
       min(intensity_actual) AS min_actual_intensity, max(intensity_actual) AS max_actual_intensity,
       ((count(intensity_actual) * 1000 + 24) // 48) / 10 AS actual_completeness_pct,
       sha256(concat_ws('||', grid_id, period_date, 0)) AS sk_daily_intensity
FROM staged_periods
WHERE period_from IS NOT NULL
GROUP BY grid_id, period_date
