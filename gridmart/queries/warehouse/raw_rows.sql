-- The rows of all three raw tables with their times read. National rows have region 0.
-- uses: readable_times
SELECT stacked.*, coalesce(regionid, 0) AS region_id, lower(trim(fuel, ' ')) AS fuel_type,
       opening.period AS period_from, closing.period AS period_to, opening.period::DATE AS period_date,
       if(isnan(perc), NULL, perc) AS share
FROM (
    SELECT 'raw_national_intensity' AS raw_table, * FROM raw_national_intensity
    UNION ALL BY NAME SELECT 'raw_generation' AS raw_table, * FROM raw_generation
    UNION ALL BY NAME SELECT 'raw_regional' AS raw_table, * FROM raw_regional
) AS stacked
LEFT JOIN readable_times AS opening ON opening.text = from_date
LEFT JOIN readable_times AS closing ON closing.text = to_date
