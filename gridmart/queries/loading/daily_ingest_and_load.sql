-- uses: landed_load
SELECT raw_table, grid_id, day_text, count(*) AS row_count, count(*) FILTER (is_new) AS rows_inserted,
       sum(forecast)::BIGINT AS forecast_sum, sum(actual)::BIGINT AS actual_sum, sum(perc) AS perc_sum
FROM landed_load
WHERE if(day_text = '2026-03-31', NOT is_replaced, NOT is_new)
GROUP BY ALL
