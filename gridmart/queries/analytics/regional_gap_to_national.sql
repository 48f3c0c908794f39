-- uses: national_readings, first_regional_rows
SELECT grid_id, region_id, count(*) AS paired_periods, avg(forecast - whole) AS avg_gap,
       avg(abs(forecast - whole)) AS avg_abs_gap, count(*) FILTER (forecast < whole) AS cleaner_periods,
       if(count(DISTINCT forecast) > 1 AND count(DISTINCT whole) > 1, corr(forecast, whole), NULL) AS correlation
FROM first_regional_rows
JOIN (SELECT grid_id, period_from, forecast::BIGINT AS whole FROM national_readings) USING (grid_id, period_from)
WHERE region_id <> 0 AND forecast - whole IS NOT NULL
GROUP BY ALL
