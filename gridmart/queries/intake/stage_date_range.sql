-- uses: landed_file_counts, landed_rows
SELECT file_id, grid_id, dataset, file_date, valid AS records_staged, count(raw_table) AS rows_staged,
       sum(forecast)::BIGINT AS forecast_sum, sum(actual)::BIGINT AS actual_sum, sum(perc) AS perc_sum
FROM landed_file_counts LEFT JOIN landed_rows USING (file_id, grid_id, file_date)
WHERE valid > 0
GROUP BY ALL
