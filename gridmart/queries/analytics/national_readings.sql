-- The national row with the highest id of each grid and period.
-- uses: raw_rows
SELECT * FROM raw_rows
WHERE raw_table = 'raw_national_intensity' AND period_from IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY grid_id, period_from)
