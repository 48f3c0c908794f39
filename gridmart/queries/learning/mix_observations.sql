-- What emission factors are fitted on: the fuel rows of each half hour with a plausible actual and a complete mix.
-- uses: national_readings, latest_shares
SELECT grid_id, period_from, reading.actual, mix.fuel_type, coalesce(mix.share, 0)::DOUBLE AS percent
FROM national_readings AS reading JOIN latest_shares AS mix USING (grid_id, region_id, period_from)
WHERE reading.actual BETWEEN 0 AND 1000
QUALIFY sum(percent) OVER (PARTITION BY grid_id, period_from) BETWEEN 98.95 AND 101.05
