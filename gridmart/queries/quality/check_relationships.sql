-- uses: fct_half_hourly_intensity, fct_half_hourly_generation
SELECT relationship, grid_id, period_date, count(*) AS orphan_rows
FROM (
    SELECT 'intensity_to_date' AS relationship, grid_id, period_date
    FROM fct_half_hourly_intensity WHERE date_key IS NULL
    UNION ALL
    SELECT 'generation_to_date', grid_id, period_date FROM fct_half_hourly_generation WHERE date_key IS NULL
    UNION ALL
    SELECT 'generation_to_intensity', grid_id, period_date
    FROM fct_half_hourly_generation ANTI JOIN fct_half_hourly_intensity USING (grid_id, period_from, region_id)
)
GROUP BY ALL
