-- uses: all_readings, dim_date
SELECT grid_id, region_id, coalesce(month, 'all') AS month_label, coalesce(kind, 'all') AS day_type,
       count(*) AS periods_count, count(DISTINCT period_date) AS days_count,
       avg(forecast) AS avg_forecast, max(forecast) AS max_forecast, avg(actual) AS avg_actual
FROM (
    SELECT *, strftime(full_date, '%Y-%m') AS month, if(is_weekend, 'weekend', 'weekday') AS kind
    FROM all_readings JOIN dim_date ON full_date = period_date
)
GROUP BY grid_id, region_id, CUBE (month, kind)
