-- The recurrence written out: each reading sums all earlier errors of its grid with their weights.
-- uses: national_readings
WITH kept AS (
    SELECT grid_id, period_from, forecast, actual - forecast AS error,
           row_number() OVER (PARTITION BY grid_id ORDER BY period_from) AS step
    FROM national_readings WHERE forecast BETWEEN 0 AND 1000 AND actual BETWEEN 0 AND 1000
)
SELECT own.grid_id, own.period_from,
       own.forecast + coalesce(sum(earlier.error * pow(0.9, own.step - earlier.step - 1)), 0) / 10
           AS corrected_forecast,
       coalesce(sum(abs(earlier.error) * pow(0.9, own.step - earlier.step - 1)), 0) / 10 AS expected_abs_error
FROM kept AS own LEFT JOIN kept AS earlier ON earlier.grid_id = own.grid_id AND earlier.step < own.step
GROUP BY own.grid_id, own.period_from, own.forecast
