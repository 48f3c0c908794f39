-- uses: stg_regional
SELECT grid_id, region_id, period_from, fuel_type, id AS source_id, fuel_percentage,
       count(*) OVER versions AS version_count
FROM stg_regional
WHERE period_from IS NOT NULL
WINDOW versions AS (PARTITION BY grid_id, region_id, period_from, fuel_type)
QUALIFY id = max(id) OVER versions
