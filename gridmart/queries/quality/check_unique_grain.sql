-- uses: raw_rows
SELECT grid_id, period_from, region_id, fuel_type, count(*) AS n_records,
       count(DISTINCT [perc]) AS distinct_values, count(DISTINCT [perc]) > 1 AS is_conflict,
       min(share) AS min_percentage, max(share) AS max_percentage
FROM raw_rows
WHERE raw_table <> 'raw_national_intensity' AND period_from IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
