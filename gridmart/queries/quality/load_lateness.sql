-- uses: raw_rows
WITH days AS (
    SELECT raw_table, grid_id, min(loaded_at)::DATE - (period_date + 1) AS delay, count(DISTINCT loaded_at) AS loads
    FROM raw_rows
    WHERE period_from IS NOT NULL AND loaded_at IS NOT NULL
    GROUP BY raw_table, grid_id, period_date
)
SELECT raw_table, grid_id, count(*) AS days_loaded, count(*) FILTER (delay > 0) AS late_days,
       count(*) FILTER (loads > 1) AS reloaded_days, max(delay)::INT AS max_delay_days,
       median(delay) AS median_delay_days
FROM days
GROUP BY ALL
