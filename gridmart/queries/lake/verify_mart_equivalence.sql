-- uses: mart_differences
WITH spans AS (
    SELECT grid_id, min(period_date) AS first_day, max(period_date) AS last_day
    FROM mart_differences WHERE status <> 'only_lake' GROUP BY ALL
    UNION ALL
    SELECT grid_id, min(period_date), max(period_date)
    FROM mart_differences WHERE status <> 'only_warehouse' GROUP BY ALL
),
windows AS (
    SELECT grid_id, max(first_day) AS window_from, min(last_day) AS window_to
    FROM spans GROUP BY ALL HAVING count(*) = 2
)
SELECT grid_id, window_from, window_to,
       count(*) FILTER (status = 'equal') AS equal_days, count(*) FILTER (status = 'differs') AS differing_days,
       count(*) FILTER (status = 'only_warehouse') AS only_warehouse,
       count(*) FILTER (status = 'only_lake') AS only_lake, bool_and(status = 'equal') AS is_equivalent
FROM windows JOIN mart_differences USING (grid_id)
WHERE period_date BETWEEN window_from AND window_to
GROUP BY ALL
