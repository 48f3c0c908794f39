-- uses: latest_shares
SELECT grid_id, region_id, period_date, count(DISTINCT period_from) AS periods_count,
       coalesce(sum(share) FILTER (fuel_category = 'renewable'), 0) / periods_count AS renewable_pct,
       coalesce(sum(share) FILTER (fuel_category = 'fossil'), 0) / periods_count AS fossil_pct,
       coalesce(sum(share) FILTER (fuel_category = 'other'), 0) / periods_count AS other_pct
FROM latest_shares
GROUP BY grid_id, region_id, period_date
