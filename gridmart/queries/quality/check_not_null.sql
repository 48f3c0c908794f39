-- uses: stg_national_intensity, stg_generation, stg_regional
WITH counts AS (
    SELECT 'stg_national_intensity' AS model, count(*) AS row_count, count(COLUMNS(* EXCLUDE (id, grid_id)))
    FROM stg_national_intensity
    UNION ALL BY NAME
    SELECT 'stg_generation' AS model, count(*) AS row_count, count(COLUMNS(* EXCLUDE (id, grid_id))) FROM stg_generation
    UNION ALL BY NAME
    SELECT 'stg_regional' AS model, count(*) AS row_count, count(COLUMNS(* EXCLUDE (id, grid_id))) FROM stg_regional
)
SELECT model, column_name, row_count, row_count - n AS null_count,
       column_name IN ('period_from', 'period_to', 'region_id', 'fuel_type') AS is_required,
       NOT is_required OR null_count = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (model, row_count)) INTO NAME column_name VALUE n)
