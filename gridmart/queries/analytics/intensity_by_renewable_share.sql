-- uses: national_readings, latest_shares
WITH mixes AS (
    SELECT grid_id, region_id, period_from,
           coalesce(sum(round(share::DOUBLE * 10)) FILTER (fuel_category = 'renewable'), 0) / 10 AS renewable
    FROM latest_shares GROUP BY ALL
)
SELECT grid_id, least(greatest(floor(renewable / 10) * 10, 0), 90)::INT AS band_from, count(*) AS periods_count,
       avg(renewable) AS avg_renewable_pct, avg(actual) AS avg_actual,
       min(actual) AS min_actual, max(actual) AS max_actual
FROM national_readings JOIN mixes USING (grid_id, region_id, period_from)
WHERE actual BETWEEN 0 AND 1000
GROUP BY ALL
