-- uses: landed_file_counts, landed_load
SELECT grid_id, dataset, file_date, is_readable, records - valid AS rejected_records, valid - loadable AS stray_records,
       count(is_new) AS rows_loaded, sum(forecast)::BIGINT AS forecast_sum, sum(perc) AS perc_sum
FROM landed_file_counts LEFT JOIN landed_load USING (file_id, grid_id, file_date)
GROUP BY ALL
