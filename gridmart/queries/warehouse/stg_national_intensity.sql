-- uses: raw_rows
SELECT id, grid_id, period_from, period_to, forecast AS forecast_intensity, actual AS actual_intensity,
       intensity_index, period_date, loaded_at
FROM raw_rows
WHERE raw_table = 'raw_national_intensity'
