-- uses: latest_shares
SELECT grid_id, region_id, period_from, coalesce(sum(round(share::DOUBLE * 10)), 0) / 10 AS total_percentage,
       count(*) AS fuel_count, count(*) - count(share) AS missing_values
FROM latest_shares
GROUP BY ALL
HAVING total_percentage NOT BETWEEN 99 AND 101
