-- uses: all_readings
SELECT grid_id, region_id, isodow(period_date) >= 6 AS is_weekend,
       (hour(period_from) * 2 + minute(period_from) // 30)::INT AS slot,
       count(*) AS periods_count, avg(forecast) AS avg_forecast, quantile_cont(forecast, 0.1) AS p10_forecast,
       quantile_cont(forecast, 0.5) AS median_forecast, quantile_cont(forecast, 0.9) AS p90_forecast
FROM all_readings
WHERE forecast IS NOT NULL
GROUP BY ALL
