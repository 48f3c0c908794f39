-- uses: raw_rows, dim_date
SELECT md5(concat_ws('-', grid_id, period_from, region_id, fuel_type)) AS generation_key, date_key,
       md5(grid_id || '-' || region_id) AS region_key, md5(fuel_type) AS fuel_key,
       grid_id, period_from, period_to, period_date, region_id, fuel_type, perc AS fuel_percentage
FROM raw_rows LEFT JOIN dim_date ON full_date = period_date
WHERE raw_table <> 'raw_national_intensity' AND period_from IS NOT NULL
