-- In each mart's list of figures, the count and the value that the report shows come first.
-- uses: raw_rows, staged_rows
WITH readings AS (
    SELECT 'warehouse' AS side, raw_table, id, grid_id, period_from, region_id, forecast::BIGINT AS forecast,
           actual::BIGINT AS actual, intensity_index, fuel_type, share::DOUBLE AS share
    FROM raw_rows WHERE period_from IS NOT NULL
    UNION ALL
    SELECT 'lake', raw_table, NULL, grid_id, try_strptime(from_text, '%Y-%m-%dT%H:%MZ') AS period,
           coalesce(regionid, 0), forecast, actual, intensity_index, lower(trim(fuel, ' ')), if(isnan(perc), NULL, perc)
    FROM staged_rows WHERE strftime(period, '%Y-%m-%dT%H:%MZ') = from_text
),
intensities AS (
    SELECT *, period_from::DATE AS period_date, actual::HUGEINT - forecast AS error,
           (abs(error) * 20000 + abs(actual)) // nullif(2 * actual::HUGEINT, 0) AS hundredths
    FROM readings WHERE raw_table <> 'raw_generation'
    QUALIFY raw_table = 'raw_national_intensity' OR 1 = row_number() OVER (
        PARTITION BY side, raw_table, grid_id, region_id, period_from
        ORDER BY fuel_type, id DESC, forecast DESC, intensity_index DESC)
),
marts AS (
    SELECT 'mart_daily_intensity' AS mart, side, grid_id, period_date, region_id, '' AS fuel_type,
           [count(*), avg(forecast), avg(actual), min(actual), max(actual), count(actual)]::DOUBLE[] AS figures,
           first(intensity_index ORDER BY alike DESC, intensity_index) AS label
    FROM (
        SELECT *,
            count(intensity_index) OVER (PARTITION BY side, grid_id, period_date, region_id, intensity_index) AS alike
        FROM intensities
    ) GROUP BY ALL
    UNION ALL
    SELECT 'mart_daily_generation_mix', side, grid_id, period_from::DATE, region_id, fuel_type,
           [count(*), avg(share), median(share), min(share), max(share)]::DOUBLE[], NULL
    FROM readings WHERE raw_table <> 'raw_national_intensity' GROUP BY ALL
    UNION ALL
    SELECT 'mart_forecast_accuracy', side, grid_id, period_date, region_id, '', [
               count(*),
               sign(sum(error)) * ((200 * abs(sum(error)) + count(error)) // nullif(2 * count(error), 0)) / 100,
               sign(sum(hundredths))
                   * ((2 * abs(sum(hundredths)) + count(hundredths)) // nullif(2 * count(hundredths), 0)) / 100,
               (2000 * count(*) FILTER (abs(error) <= 10) + count(*)) // (2 * count(*)),
               (2000 * count(*) FILTER (abs(error) > 30 OR error IS NULL) + count(*)) // (2 * count(*))
           ]::DOUBLE[], NULL
    FROM intensities WHERE actual IS NOT NULL GROUP BY ALL
),
spans AS (
    SELECT mart, grid_id, max(first_day) AS first_day, min(last_day) AS last_day
    FROM (
        SELECT mart, grid_id, side, min(period_date) AS first_day, max(period_date) AS last_day FROM marts GROUP BY ALL
    )
    GROUP BY ALL HAVING count(*) = 2
)
SELECT mart, grid_id, period_date, region_id, fuel_type,
       CASE WHEN warehouse.side IS NULL THEN 'only_lake' WHEN lake.side IS NULL THEN 'only_warehouse'
            WHEN lake.label IS NOT DISTINCT FROM warehouse.label AND list_bool_and([
                coalesce(abs(pair[1] - pair[2]) <= 0.00001, false) OR pair[1] IS NOT DISTINCT FROM pair[2]
                FOR pair IN list_zip(lake.figures, warehouse.figures)]) THEN 'equal'
            ELSE 'differs' END AS status,
       lake.figures[1]::BIGINT AS lake_periods, warehouse.figures[1]::BIGINT AS warehouse_periods,
       lake.figures[2] AS lake_value, warehouse.figures[2] AS warehouse_value
FROM (FROM marts WHERE side = 'lake') AS lake
FULL JOIN (FROM marts WHERE side = 'warehouse') AS warehouse USING (mart, grid_id, period_date, region_id, fuel_type)
JOIN spans USING (mart, grid_id)
WHERE period_date BETWEEN first_day AND last_day
