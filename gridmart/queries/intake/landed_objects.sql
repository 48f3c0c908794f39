-- The coerced members of every record, region and mix entry, each known by its positions in the document.
-- uses: landed_values, declared_paths
SELECT file_id, positions, positions[1] AS record_pos,
       try_cast(max(number) FILTER (path LIKE '%.forecast') AS INT) AS forecast,
       try_cast(max(number) FILTER (path LIKE '%.actual') AS INT) AS actual,
       max(text) FILTER (path LIKE '%.index') AS intensity_index,
       try_cast(max(number) FILTER (path LIKE '%.regionid') AS BIGINT) AS regionid,
       max(text) FILTER (path LIKE '%.dnoregion') AS dnoregion,
       max(text) FILTER (path LIKE '%.shortname') AS shortname,
       max(text) FILTER (path LIKE '%.fuel') AS fuel,
       max(number) FILTER (path LIKE '%.perc') AS perc
FROM landed_values SEMI JOIN declared_paths USING (dataset, path)
GROUP BY file_id, positions
