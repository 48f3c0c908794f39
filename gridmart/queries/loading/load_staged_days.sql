-- uses: raw_rows, staged_rows
WITH committed AS (SELECT *, file_date::VARCHAR AS day_text FROM staged_rows WHERE commits),
loaded AS (
    SELECT raw_table, grid_id, day_text, forecast, actual, perc, false AS is_new
    FROM (SELECT *, left(from_date, 10) AS day_text FROM raw_rows)
    ANTI JOIN committed USING (raw_table, grid_id, day_text)
    UNION ALL
    SELECT raw_table, grid_id, day_text, forecast, actual, perc::FLOAT, true FROM committed WHERE NOT is_stray
)
SELECT raw_table, grid_id, day_text, count(*) AS row_count, count(*) FILTER (is_new) AS rows_inserted,
       sum(forecast)::BIGINT AS forecast_sum, sum(actual)::BIGINT AS actual_sum, sum(perc) AS perc_sum
FROM loaded
GROUP BY ALL
