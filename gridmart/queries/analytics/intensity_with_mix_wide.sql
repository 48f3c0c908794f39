-- uses: all_readings, latest_shares
SELECT grid_id, region_id, period_from, reading.forecast AS forecast_intensity, reading.actual AS actual_intensity,
       sum(mix.share) FILTER (mix.fuel_type = 'wind') AS wind_pct,
       sum(mix.share) FILTER (mix.fuel_type = 'solar') AS solar_pct,
       sum(mix.share) FILTER (mix.fuel_type = 'hydro') AS hydro_pct,
       sum(mix.share) FILTER (mix.fuel_type = 'biomass') AS biomass_pct,
       sum(mix.share) FILTER (mix.fuel_type = 'gas') AS gas_pct,
       sum(mix.share) FILTER (mix.fuel_type = 'coal') AS coal_pct,
       sum(mix.share) FILTER (mix.fuel_category = 'other') AS other_pct,
       count(mix.id)::INT AS fuel_count
FROM all_readings AS reading LEFT JOIN latest_shares AS mix USING (grid_id, region_id, period_from)
GROUP BY ALL
