-- uses: stg_national_intensity, stg_generation
SELECT reading.id AS intensity_id, mix.id AS generation_id, grid_id, period_from,
       forecast_intensity, actual_intensity, fuel_type, fuel_percentage
FROM stg_national_intensity AS reading JOIN stg_generation AS mix USING (grid_id, period_from)
WHERE abs(epoch_us(reading.loaded_at) - epoch_us(mix.loaded_at)) <= epoch_us(INTERVAL 48 HOUR)
