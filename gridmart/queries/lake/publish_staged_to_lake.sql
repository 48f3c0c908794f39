-- uses: staged_rows
SELECT dataset, grid_id, file_date, count(*) AS row_count, count(DISTINCT from_text) AS period_texts,
       min(from_text) AS first_from, max(from_text) AS last_from,
       sum(forecast)::BIGINT AS forecast_sum, sum(perc) AS perc_sum
FROM staged_rows
GROUP BY ALL
