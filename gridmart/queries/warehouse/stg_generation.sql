-- uses: raw_rows
SELECT id, grid_id, period_from, period_to, fuel_type, perc AS fuel_percentage, period_date, loaded_at
FROM raw_rows
WHERE raw_table = 'raw_generation'
