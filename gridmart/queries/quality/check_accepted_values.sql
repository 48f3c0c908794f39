-- uses: raw_rows
SELECT raw_table, grid_id, intensity_index AS bad_value, count(*) AS n_records, min(id) AS first_id
FROM raw_rows
WHERE intensity_index NOT IN ('very low', 'low', 'moderate', 'high', 'very high')
GROUP BY ALL
