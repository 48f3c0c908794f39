-- The given raw rows, marked if a landed file replaces them, and the new rows that those files bring.
-- uses: raw_rows, landed_rows, loadable_files
SELECT given.*, false AS is_new, file_date IS NOT NULL AS is_replaced
FROM (SELECT * EXCLUDE (region_id), left(from_date, 10) AS day_text FROM raw_rows) AS given
LEFT JOIN loadable_files USING (raw_table, grid_id, day_text)
UNION ALL BY NAME
SELECT * REPLACE (perc::FLOAT AS perc) RENAME (from_text AS from_date),
       file_date::VARCHAR AS day_text, true AS is_new, false AS is_replaced
FROM landed_rows
WHERE starts_with(from_text, file_date::VARCHAR)
