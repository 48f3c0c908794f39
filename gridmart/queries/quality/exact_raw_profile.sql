-- The true numbers that the approximate profile estimates.
-- uses: raw_rows
SELECT raw_table, coalesce(period_date::VARCHAR, 'all') AS day_label, count(*) AS row_count,
       count(DISTINCT (grid_id, region_id)) AS series,
       count(DISTINCT (grid_id, region_id, period_from, fuel_type)) AS readings
FROM raw_rows
WHERE period_from IS NOT NULL
GROUP BY raw_table, ROLLUP (period_date)
