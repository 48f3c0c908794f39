-- uses: landed_file_counts
SELECT file_id, grid_id, dataset, file_date, is_readable,
       records AS records_total, valid AS records_kept, records - valid AS records_rejected
FROM landed_file_counts
