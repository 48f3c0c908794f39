-- uses: raw_rows, readable_times
WITH loaded AS (
    SELECT grid_id, period_date, fuel_type, share, false AS refreshed
    FROM raw_rows
    ANTI JOIN (SELECT grid_id, file_date AS period_date FROM staged_generation) USING (grid_id, period_date)
    WHERE raw_table = 'raw_generation' AND period_from IS NOT NULL
    UNION ALL
    SELECT grid_id, file_date, lower(trim(fuel, ' ')), if(isnan(perc), NULL, perc)::FLOAT, true
    FROM staged_generation JOIN readable_times ON text = from_text AND period::DATE = file_date
)
SELECT grid_id, period_date, fuel_type, avg(share) AS avg_percentage, median(share::DOUBLE) AS median_percentage,
       min(share) AS min_percentage, max(share) AS max_percentage, count(*) AS periods_count, refreshed
FROM loaded
GROUP BY ALL
