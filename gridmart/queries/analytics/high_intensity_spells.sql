-- uses: all_readings
WITH marked AS (
    SELECT *, is_high AND lag(is_high) OVER in_time AND period_from - lag(period_from) OVER in_time = INTERVAL 30 MINUTE
              AS goes_on
    FROM (SELECT *, intensity_index IN ('high', 'very high') AS is_high FROM all_readings)
    WINDOW in_time AS (PARTITION BY grid_id, region_id ORDER BY period_from)
),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY grid_id, region_id ORDER BY period_from) AS spell
    FROM marked
)
SELECT grid_id, region_id, min(period_from) AS spell_from, max(period_from) + INTERVAL 30 MINUTE AS spell_to,
       count(*) AS periods_count, count(*) FILTER (intensity_index = 'very high') AS very_high_periods,
       max(forecast) AS peak_forecast
FROM numbered
WHERE is_high
GROUP BY grid_id, region_id, spell
HAVING count(*) >= 4
