-- All the values whose quantiles are estimated, per grid and fuel.
-- uses: raw_rows
SELECT grid_id, fuel_type, list(share) AS shares
FROM raw_rows
WHERE share IS NOT NULL
GROUP BY ALL
ORDER BY grid_id, fuel_type
