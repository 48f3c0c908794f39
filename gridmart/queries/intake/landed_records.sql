-- Every record with its file, its times and the first reason to reject it, which is null for a valid one.
-- uses: landed_values, declared_paths
WITH faults AS (
    SELECT file_id, positions[1] AS record_pos, reason
    FROM landed_values JOIN declared_paths USING (dataset, path)
    WHERE CASE WHEN kind = 'optional integer' AND json_type = 'null' THEN true
               WHEN kind LIKE '%integer' THEN number = floor(number) AND number BETWEEN -2147483648 AND 2147483647
               WHEN kind = 'percentage' THEN number BETWEEN 0 AND 100
               WHEN kind = 'label' THEN text IN ('very low', 'low', 'moderate', 'high', 'very high')
               ELSE json_type = kind END IS NOT TRUE
    UNION ALL
    SELECT file_id, positions[1], reason
    FROM (
        SELECT file_id, positions, member.path, reason
        FROM landed_values AS parent
        JOIN declared_paths AS member ON member.dataset = parent.dataset AND member.parent_path = parent.path
        WHERE kind <> 'optional integer' AND member.path NOT LIKE '%[]'
    ) ANTI JOIN landed_values USING (file_id, positions, path)
),
verdicts AS (
    SELECT file_id, record_pos,
           arg_min(reason, list_position(['bad_period', 'bad_region', 'bad_intensity', 'bad_mix'], reason)) AS fault
    FROM faults GROUP BY ALL
),
records AS (
    SELECT file_id, positions[1] AS record_pos,
           bool_or(path = '$' AND json_type = 'object') AS is_object,
           max(text) FILTER (path = '$.from' AND json_type = 'string') AS from_text,
           max(text) FILTER (path = '$.to' AND json_type = 'string') AS to_text
    FROM landed_values GROUP BY ALL
)
SELECT file_id, record_pos, grid_id, dataset, file_date, from_text, to_text,
       if(is_object, fault, 'not_object') AS reason, reason IS NULL AS is_valid,
       starts_with(from_text, file_date::VARCHAR) IS NOT TRUE AS is_stray
FROM records JOIN landed_files USING (file_id) LEFT JOIN verdicts USING (file_id, record_pos)
