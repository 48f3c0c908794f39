-- The payload is compared as JSON, not as text: white space and the order of members are free.
-- uses: landed_records, landed_file_counts
WITH elements AS (
    SELECT file_id, element.key::INT AS record_pos, element.value::VARCHAR AS payload
    FROM landed_files JOIN landed_file_counts USING (file_id), json_each(if(is_readable, body, '[]')) AS element
)
SELECT file_id, record_pos, grid_id, dataset, file_date, reason, payload
FROM landed_records JOIN elements USING (file_id, record_pos)
WHERE NOT is_valid
UNION ALL
SELECT file_id, -1, grid_id, dataset, file_date, 'unreadable_file', body
FROM landed_files
WHERE file_id IN (SELECT file_id FROM landed_file_counts WHERE NOT is_readable)
