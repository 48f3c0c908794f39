-- uses: raw_rows
SELECT id, grid_id, period_from, period_to, region_id, dnoregion AS dno_region, shortname AS region_shortname,
       forecast AS forecast_intensity, intensity_index, fuel_type, perc AS fuel_percentage, period_date, loaded_at
FROM raw_rows
WHERE raw_table = 'raw_regional'
