-- uses: raw_rows
WITH expected AS (
    SELECT grid_id, unnest(['raw_national_intensity', 'raw_generation', 'raw_regional']) AS raw_table
    FROM (SELECT DISTINCT grid_id FROM raw_rows)
)
SELECT grid_id, raw_table, count(*) FILTER (period_date >= DATE '2026-03-31') AS fresh_rows,
       fresh_rows > 0 AS is_fresh, max(period_from) AS latest_period,
       if(is_fresh, 0, DATE '2026-03-31' - max(period_date))::INT AS days_behind
FROM expected LEFT JOIN raw_rows USING (grid_id, raw_table)
GROUP BY grid_id, raw_table
