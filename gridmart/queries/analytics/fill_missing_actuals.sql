-- uses: national_readings
WITH measured AS (
    SELECT grid_id, period_from, epoch(period_from) / 60 AS minute, actual
    FROM national_readings WHERE actual BETWEEN 0 AND 1000
),
placed AS (
    SELECT reading.grid_id, reading.period_from, reading.forecast, earlier.actual AS start_value,
           later.actual - earlier.actual AS rise, epoch(reading.period_from) / 60 - earlier.minute AS elapsed,
           later.minute - earlier.minute AS span,
           CASE WHEN span = 0 THEN 'measured' WHEN span <= 180 THEN 'interpolated'
                WHEN forecast BETWEEN 0 AND 1000 THEN 'forecast' ELSE 'none' END AS method
    FROM national_readings AS reading
    ASOF LEFT JOIN measured AS earlier
        ON earlier.grid_id = reading.grid_id AND earlier.period_from <= reading.period_from
    ASOF LEFT JOIN measured AS later
        ON later.grid_id = reading.grid_id AND later.period_from >= reading.period_from
)
SELECT grid_id, period_from,
       CASE method WHEN 'measured' THEN start_value WHEN 'interpolated' THEN start_value + rise * elapsed / span
                   WHEN 'forecast' THEN forecast END AS filled_intensity,
       method
FROM placed
