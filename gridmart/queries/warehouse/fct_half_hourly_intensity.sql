-- uses: raw_rows, first_regional_rows, dim_date
SELECT md5(concat_ws('-', grid_id, period_from, region_id)) AS intensity_key, date_key,
       md5(grid_id || '-' || region_id) AS region_key, grid_id, period_from, period_to, period_date, region_id,
       forecast AS forecast_intensity, actual AS actual_intensity, intensity_index
FROM (
    SELECT * FROM raw_rows WHERE raw_table = 'raw_national_intensity' AND period_from IS NOT NULL
    UNION ALL SELECT * FROM first_regional_rows
)
LEFT JOIN dim_date ON full_date = period_date
