-- uses: dim_region, fct_half_hourly_intensity, fct_half_hourly_generation
SELECT model, key_value, count(*) AS n_records
FROM (
    SELECT 'dim_region' AS model, region_key AS key_value FROM dim_region
    UNION ALL SELECT 'fct_half_hourly_intensity', intensity_key FROM fct_half_hourly_intensity
    UNION ALL SELECT 'fct_half_hourly_generation', generation_key FROM fct_half_hourly_generation
)
GROUP BY ALL
HAVING count(*) > 1
