-- The flat rows of all three datasets' valid records, under the column names of the raw tables.
-- uses: flatten_national_intensity, flatten_generation_mix, flatten_regional_mix
SELECT 'raw_national_intensity' AS raw_table, * EXCLUDE (is_stray)
       RENAME (intensity_forecast AS forecast, intensity_actual AS actual) FROM flatten_national_intensity
UNION ALL BY NAME
SELECT 'raw_generation' AS raw_table, * FROM flatten_generation_mix
UNION ALL BY NAME
SELECT 'raw_regional' AS raw_table, * RENAME (intensity_forecast AS forecast, percentage AS perc)
FROM flatten_regional_mix
