-- uses: national_readings
SELECT grid_id, period_date, count(*) AS periods_count,
       avg(forecast) AS avg_forecast_intensity, avg(actual) AS avg_actual_intensity,
       min(actual) AS min_actual_intensity, max(actual) AS max_actual_intensity,
       ((count(actual) * 1000 + 24) // 48) / 10 AS actual_completeness_pct
FROM national_readings
GROUP BY ALL
