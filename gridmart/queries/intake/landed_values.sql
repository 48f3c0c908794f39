-- Every JSON value in the records of the readable files, with its path and its position in each list above it.
-- Of an object's members with the same name, only the last one is visited.
WITH RECURSIVE walk AS (
    SELECT file_id, dataset, NULL::VARCHAR AS path, []::INT[] AS positions,
           if(json_valid(body), body, 'null')::JSON AS value
    FROM landed_files
    WHERE json_type(value) = 'ARRAY'
    UNION ALL
    SELECT file_id, dataset, coalesce(path || if(is_list, '[]', '.' || names[number]), '$'),
           if(is_list, list_append(positions, number::INT - 1), positions), child
    FROM (
        SELECT * EXCLUDE (children), unnest(children) AS child, generate_subscripts(children, 1) AS number
        FROM (
            SELECT * EXCLUDE (value), json_type(value) = 'ARRAY' AS is_list, json_keys(value) AS names,
                   if(is_list, json_extract(value, '$[*]'), json_extract(value, '$.*')) AS children
            FROM walk
        )
    )
    WHERE is_list OR NOT list_contains(names[number + 1:], names[number])
)
SELECT file_id, dataset, path, positions,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(value)) END AS json_type,
       if(json_type IN ('object', 'array'), NULL, value ->> '$') AS text,
       CASE WHEN json_type = 'boolean' THEN (text = 'true')::INT
            WHEN json_type = 'number' OR regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(text AS DOUBLE) END AS number
FROM walk
WHERE path IS NOT NULL
