-- uses: raw_rows
WITH misses AS (
    SELECT grid_id, period_from, max(abs(actual::BIGINT - forecast))::INT AS error,
           period_from - lag(period_from) OVER (PARTITION BY grid_id ORDER BY period_from) <= INTERVAL 60 MINUTE
               AS goes_on
    FROM raw_rows
    WHERE period_from IS NOT NULL AND forecast BETWEEN 0 AND 1000 AND actual BETWEEN 0 AND 1000
      AND abs(actual::BIGINT - forecast) > 30
    GROUP BY grid_id, period_from
)
SELECT grid_id, min(period_from) AS episode_from, max(period_from) + INTERVAL 30 MINUTE AS episode_to,
       count(*) AS missed_periods, max(error) AS worst_error
FROM (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY grid_id ORDER BY period_from) AS episode
    FROM misses
)
GROUP BY grid_id, episode
HAVING count(*) >= 3
