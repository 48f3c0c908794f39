-- uses: stg_national_intensity
SELECT id, grid_id, period_from, forecast_intensity, actual_intensity
FROM stg_national_intensity
WHERE least(forecast_intensity, actual_intensity) < 0 OR greatest(forecast_intensity, actual_intensity) > 1000
