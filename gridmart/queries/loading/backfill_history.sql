-- uses: landed_load, loadable_files
WITH files AS (
    SELECT raw_table, grid_id, day_text, file_date - ((file_date - DATE '2025-10-01') % 14)::INT AS window_start
    FROM loadable_files
    WHERE file_date BETWEEN DATE '2025-10-01' AND DATE '2026-03-31'
)
SELECT raw_table, grid_id, window_start, least(window_start + 13, DATE '2026-03-31') AS window_end,
       count(DISTINCT day_text) AS days_replaced,
       count(*) FILTER (is_replaced) AS rows_deleted, count(*) FILTER (is_new) AS rows_inserted,
       (sum(forecast) FILTER (is_new))::BIGINT AS forecast_sum, sum(perc) FILTER (is_new) AS perc_sum
FROM files LEFT JOIN landed_load USING (raw_table, grid_id, day_text)
GROUP BY ALL
