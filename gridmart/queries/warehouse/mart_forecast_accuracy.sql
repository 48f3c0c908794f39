-- Division is done in whole numbers, so that halves are rounded exactly.
-- uses: forecast_error_bands, dim_date
WITH days AS (
    SELECT grid_id, period_from::DATE AS period_date, count(*) AS n,
           sum(signed_error) AS errors, nullif(count(signed_error), 0) AS n_errors,
           sum((pct_error * 100)::BIGINT) AS hundredths, nullif(count(pct_error), 0) AS n_hundredths,
           count(*) FILTER (accuracy_band = 'accurate') AS n_accurate, count(*) FILTER (accuracy_band = 'off') AS n_off
    FROM forecast_error_bands GROUP BY ALL
)
SELECT md5(concat_ws('-', grid_id, period_date, 0)) AS forecast_accuracy_key, date_key,
       md5(grid_id || '-0') AS region_key, grid_id, period_date, 0::BIGINT AS region_id, n AS periods_with_actual,
       sign(errors) * ((200 * abs(errors) + n_errors) // (2 * n_errors)) / 100 AS avg_error,
       sign(hundredths) * ((2 * abs(hundredths) + n_hundredths) // (2 * n_hundredths)) / 100 AS avg_pct_error,
       ((2000 * n_accurate + n) // (2 * n)) / 10 AS pct_accurate,
       ((2000 * n_off + n) // (2 * n)) / 10 AS pct_off
FROM days LEFT JOIN dim_date ON full_date = period_date
