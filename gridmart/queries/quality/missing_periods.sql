-- uses: raw_rows
SELECT raw_table, grid_id, region_id,
       lag(period_from) OVER (PARTITION BY raw_table, grid_id, region_id ORDER BY period_from) + INTERVAL 30 MINUTE
           AS gap_from,
       period_from AS gap_to, ceil(date_diff('minute', gap_from, gap_to) / 30)::BIGINT AS missing_count
FROM (SELECT DISTINCT raw_table, grid_id, region_id, period_from FROM raw_rows WHERE period_from IS NOT NULL)
QUALIFY gap_from < gap_to
