-- uses: first_regional_rows
WITH ranked AS (
    SELECT grid_id, period_date, region_id, avg(forecast) AS avg_forecast,
           (rank() OVER (PARTITION BY grid_id, period_date ORDER BY avg(forecast)))::INT AS day_rank,
           (count(*) OVER (PARTITION BY grid_id, period_date))::INT AS regions_ranked
    FROM first_regional_rows
    WHERE forecast IS NOT NULL
    GROUP BY grid_id, period_date, region_id
)
SELECT ranked.*, rank_before - day_rank AS rank_change
FROM ranked
LEFT JOIN (SELECT grid_id, region_id, period_date + 1 AS period_date, day_rank AS rank_before FROM ranked)
    USING (grid_id, region_id, period_date)
