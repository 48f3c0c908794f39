-- uses: landed_file_counts
SELECT file_id, grid_id, dataset, file_date,
       CASE WHEN NOT is_readable THEN 'failed' WHEN records = 0 THEN 'empty' ELSE 'ok' END AS status,
       records AS records_fetched, of_the_day AS records_kept, records - of_the_day AS records_dropped
FROM landed_file_counts
