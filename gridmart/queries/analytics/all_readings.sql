-- One reading per grid, region and period, with the grid itself as region 0.
-- uses: national_readings, first_regional_rows
SELECT * FROM national_readings
UNION ALL
SELECT * FROM first_regional_rows WHERE region_id <> 0
