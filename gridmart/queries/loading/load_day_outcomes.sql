-- uses: raw_rows, staged_rows
WITH files AS (
    SELECT raw_table, grid_id, file_date, file_date::VARCHAR AS day_text, commits,
           count(*) FILTER (is_stray) AS strays, count(*) FILTER (NOT is_stray) AS own
    FROM staged_rows GROUP BY ALL
),
stored AS (SELECT raw_table, grid_id, left(from_date, 10) AS day_text, count(*) AS n FROM raw_rows GROUP BY ALL)
SELECT grid_id, file_date, if(commits, 'committed', 'rolled_back') AS status, count(*)::INT AS datasets_staged,
       sum(strays)::BIGINT AS strays_skipped, sum(if(commits, coalesce(n, 0), 0))::BIGINT AS rows_deleted,
       sum(if(commits, own, 0))::BIGINT AS rows_inserted
FROM files LEFT JOIN stored USING (raw_table, grid_id, day_text)
GROUP BY ALL
