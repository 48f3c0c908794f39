-- uses: dim_date, national_readings
SELECT dim_date.*, count(n) AS grids_reporting, count(*) FILTER (n >= 48) AS grids_complete,
       coalesce(sum(n), 0)::BIGINT AS periods_loaded
FROM dim_date
LEFT JOIN (SELECT grid_id, period_date, count(*) AS n FROM national_readings GROUP BY ALL) ON period_date = full_date
GROUP BY ALL
