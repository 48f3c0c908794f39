-- uses: raw_rows
SELECT DISTINCT md5(fuel_type) AS fuel_key, fuel_type,
       CASE WHEN fuel_type IN ('wind', 'solar', 'hydro', 'biomass') THEN 'renewable'
            WHEN fuel_type IN ('gas', 'coal') THEN 'fossil' ELSE 'other' END AS fuel_category
FROM raw_rows
WHERE raw_table <> 'raw_national_intensity'
