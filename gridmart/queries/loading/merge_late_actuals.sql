-- uses: national_readings, staged_periods
WITH offers AS (
    SELECT * FROM staged_periods
    WHERE period_from IS NOT NULL
      AND least(intensity_forecast, intensity_actual, 0) >= -2147483648
      AND greatest(intensity_forecast, intensity_actual, 0) <= 2147483647
    QUALIFY 1 = row_number() OVER (
        PARTITION BY grid_id, period_from
        ORDER BY file_date DESC, intensity_actual DESC NULLS LAST, intensity_forecast DESC
    )
)
SELECT grid_id, period_from, if(id IS NULL, intensity_forecast, forecast)::INT AS forecast_intensity,
       coalesce(intensity_actual, actual)::INT AS actual_intensity,
       CASE WHEN id IS NULL THEN 'inserted'
            WHEN intensity_actual IS NOT NULL AND intensity_actual IS DISTINCT FROM actual THEN 'updated'
            ELSE 'unchanged' END AS action
FROM national_readings FULL JOIN offers USING (grid_id, period_from)
