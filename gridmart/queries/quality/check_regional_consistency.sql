-- uses: stg_regional
SELECT grid_id, region_id, period_from, count(*) AS row_count,
       count(DISTINCT [forecast_intensity]) AS forecast_variants, count(DISTINCT [intensity_index]) AS index_variants,
       min(forecast_intensity) AS min_forecast, max(forecast_intensity) AS max_forecast
FROM stg_regional
WHERE period_from IS NOT NULL
GROUP BY ALL
HAVING forecast_variants > 1 OR index_variants > 1
