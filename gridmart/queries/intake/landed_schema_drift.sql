-- uses: landed_values, declared_paths
SELECT dataset, path, json_type, count(*) AS value_count, count(DISTINCT file_id) AS file_count,
       min(file_date) AS first_date, max(file_date) AS last_date, path = '$' OR kind IS NOT NULL AS is_declared
FROM landed_values JOIN landed_files USING (file_id, dataset) LEFT JOIN declared_paths USING (dataset, path)
GROUP BY ALL
