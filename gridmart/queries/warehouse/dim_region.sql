-- uses: raw_rows
SELECT md5(grid_id || '-' || region_id) AS region_key, *
FROM (
    SELECT DISTINCT grid_id, regionid AS region_id, dnoregion AS dno_region, shortname AS region_shortname
    FROM raw_regional
    UNION ALL
    SELECT DISTINCT grid_id, 0, 'National Grid', 'National Grid' FROM raw_rows
)
