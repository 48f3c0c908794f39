-- The row with the highest id of each grid, region, period and fuel type, with the fuel's category.
-- uses: raw_rows, dim_fuel
SELECT * FROM raw_rows JOIN dim_fuel USING (fuel_type)
WHERE period_from IS NOT NULL AND regionid IS DISTINCT FROM 0
QUALIFY id = max(id) OVER (PARTITION BY grid_id, region_id, period_from, fuel_type)
