-- uses: stg_regional
WITH periods AS (
    SELECT * FROM stg_regional WHERE period_from IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY grid_id, region_id, period_from)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY grid_id, region_id ORDER BY period_from)
            - row_number() OVER (PARTITION BY grid_id, region_id, dno_region, region_shortname ORDER BY period_from)
              AS island
    FROM periods
),
versions AS (
    SELECT grid_id, region_id, dno_region, region_shortname, island, min(period_from) AS valid_from, count(*) AS n
    FROM islands GROUP BY ALL
)
SELECT grid_id, region_id, (row_number() OVER in_time)::INT AS version_no, dno_region, region_shortname,
       valid_from, lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current, n AS period_count
FROM versions
WINDOW in_time AS (PARTITION BY grid_id, region_id ORDER BY valid_from)
