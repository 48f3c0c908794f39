-- uses: requested_days, national_readings
WITH outstanding AS (
    SELECT grid_id, day, coalesce(n, 0) AS periods,
           day - (row_number() OVER (PARTITION BY grid_id ORDER BY day))::INT AS island
    FROM (SELECT DISTINCT grid_id, day FROM requested_days)
    LEFT JOIN (SELECT grid_id, period_date AS day, count(*) AS n FROM national_readings GROUP BY ALL)
        USING (grid_id, day)
    WHERE coalesce(n, 0) < 48
)
SELECT grid_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count,
       sum(periods)::BIGINT AS periods_loaded
FROM outstanding
GROUP BY grid_id, island
