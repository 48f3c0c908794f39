-- uses: landed_records, landed_file_counts
WITH days AS (
    SELECT grid_id, unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
    FROM landed_files GROUP BY grid_id
),
expected AS (
    SELECT *, unnest(['national_intensity', 'national_generation_mix', 'regional_intensity_generation_mix']) AS dataset
    FROM days
),
covered AS (
    SELECT file_id, count(DISTINCT from_text) AS n
    FROM landed_records
    WHERE is_valid AND NOT is_stray AND regexp_full_match(from_text[11:], 'T([01]\d|2[0-3]):[0-5]\dZ')
    GROUP BY ALL
)
SELECT grid_id, dataset, file_date,
       CASE WHEN is_readable IS NULL THEN 'missing' WHEN NOT is_readable THEN 'unreadable'
            WHEN records = 0 THEN 'empty' WHEN n >= 48 THEN 'complete' ELSE 'incomplete' END AS status,
       coalesce(n, 0) AS periods
FROM expected LEFT JOIN landed_file_counts USING (grid_id, dataset, file_date) LEFT JOIN covered USING (file_id)
