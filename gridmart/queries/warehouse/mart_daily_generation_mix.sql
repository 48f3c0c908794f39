-- uses: fct_half_hourly_generation, dim_fuel
SELECT md5(concat_ws('-', grid_id, period_date, region_id, fuel_type)) AS daily_generation_key,
       date_key, region_key, fuel_key, grid_id, period_date, region_id, fuel_type,
       avg(share) AS avg_percentage, median(share::DOUBLE) AS median_percentage,
       min(share) AS min_percentage, max(share) AS max_percentage, count(*) AS periods_count, fuel_category
FROM (SELECT *, if(isnan(fuel_percentage), NULL, fuel_percentage) AS share FROM fct_half_hourly_generation)
JOIN dim_fuel USING (fuel_key, fuel_type)
GROUP BY ALL
