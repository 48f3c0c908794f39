-- uses: all_readings
WITH kept AS (
    SELECT *, avg(forecast) OVER (PARTITION BY grid_id, region_id, period_date) AS day_avg
    FROM all_readings WHERE forecast BETWEEN 0 AND 1000
)
SELECT grid_id, region_id, period_date, window_start, avg(forecast) AS window_avg, day_avg
FROM (SELECT *, period_from - to_minutes(unnest([0, 30, 60, 90])) AS window_start FROM kept)
GROUP BY grid_id, region_id, period_date, window_start, day_avg
HAVING count(*) = 4
QUALIFY row_number() OVER (PARTITION BY grid_id, region_id, period_date ORDER BY window_avg, window_start) = 1
