-- The rows of all three staged tables under raw column names, and whether their grid's day can be committed.
SELECT *, NOT starts_with(from_text, file_date::VARCHAR) AS is_stray,
       min(
           NOT starts_with(from_text, file_date::VARCHAR)
           OR (least(forecast, actual, 0) >= -2147483648 AND greatest(forecast, actual, 0) <= 2147483647)
       ) OVER (PARTITION BY grid_id, file_date) AS commits
FROM (
    SELECT 'national_intensity' AS dataset, 'raw_national_intensity' AS raw_table,
           * RENAME (intensity_forecast AS forecast, intensity_actual AS actual) FROM staged_intensity
    UNION ALL BY NAME
    SELECT 'national_generation_mix' AS dataset, 'raw_generation' AS raw_table, * FROM staged_generation
    UNION ALL BY NAME
    SELECT 'regional_intensity_generation_mix' AS dataset, 'raw_regional' AS raw_table,
           * RENAME (intensity_forecast AS forecast, percentage AS perc) FROM staged_regional
)
