-- The row that gives a region's intensity for a period: the first by fuel type, ties to the highest id.
-- uses: raw_rows
SELECT * FROM raw_rows
WHERE raw_table = 'raw_regional' AND period_from IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY grid_id, region_id, period_from ORDER BY fuel_type, id DESC) = 1
