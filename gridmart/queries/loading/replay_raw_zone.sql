-- uses: landed_file_counts, landed_rows, requested_days
WITH taken AS (
    SELECT file_id, CASE WHEN day IS NOT NULL THEN 'backfill' WHEN fetched_at::DATE <= file_date + 1 THEN 'nightly' END
               AS landed_by
    FROM landed_files
    LEFT JOIN (SELECT DISTINCT grid_id AS asking_grid, day FROM requested_days)
        ON asking_grid = grid_id AND day = file_date
),
flat AS (
    SELECT file_id, count(*) AS n, sum(forecast)::BIGINT AS forecast_sum, sum(perc::FLOAT::DOUBLE) AS perc_sum
    FROM landed_rows WHERE starts_with(from_text, file_date::VARCHAR) GROUP BY file_id
)
SELECT file_id, grid_id, dataset, file_date, landed_by, of_the_day AS raw_records, loadable AS validated_records,
       of_the_day - loadable AS quarantined_records, coalesce(n, 0) AS staged_rows, coalesce(n, 0) AS rows_replayed,
       forecast_sum, perc_sum
FROM landed_file_counts JOIN taken USING (file_id) LEFT JOIN flat USING (file_id)
WHERE landed_by IS NOT NULL
