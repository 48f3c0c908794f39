-- Division is done in whole numbers, so that halves are rounded exactly.
-- uses: stg_national_intensity
SELECT id, grid_id, period_from, forecast_intensity, actual_intensity,
       actual_intensity::BIGINT - forecast_intensity AS signed_error,
       ((abs(signed_error) * 20000 + abs(actual_intensity::BIGINT)) // nullif(2 * actual_intensity::BIGINT, 0)) / 100
           AS pct_error,
       CASE WHEN abs(signed_error) <= 10 THEN 'accurate' WHEN abs(signed_error) <= 30 THEN 'close' ELSE 'off' END
           AS accuracy_band
FROM stg_national_intensity
WHERE period_from IS NOT NULL AND actual_intensity IS NOT NULL
