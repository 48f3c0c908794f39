-- Every landed file with the numbers of its records.
-- uses: landed_records
WITH counts AS (
    SELECT file_id, count(record_pos) AS records,
           count(*) FILTER (is_valid) AS valid,
           count(*) FILTER (NOT is_stray) AS of_the_day,
           count(*) FILTER (is_valid AND NOT is_stray) AS loadable
    FROM landed_files LEFT JOIN landed_records USING (file_id)
    GROUP BY ALL
)
SELECT grid_id, dataset, file_date, counts.*, json_type(if(json_valid(body), body, 'null')) = 'ARRAY' AS is_readable
FROM landed_files JOIN counts USING (file_id)
