-- uses: stg_national_intensity, lake_daily_intensity
WITH warehouse AS (
    SELECT grid_id, period_date, [count(*), avg(forecast_intensity), avg(actual_intensity),
                                  min(actual_intensity), max(actual_intensity)] AS ours
    FROM stg_national_intensity WHERE period_from IS NOT NULL GROUP BY ALL
),
lake AS (
    SELECT grid_id, period_date, [periods_count, avg_forecast_intensity, avg_actual_intensity,
                                  min_actual_intensity, max_actual_intensity] AS theirs
    FROM lake_daily_intensity
),
paired AS (
    SELECT *, list_filter(
        ['periods_count', 'avg_forecast', 'avg_actual', 'min_actual', 'max_actual'],
        lambda name, i: (ours[i] IS NULL) <> (theirs[i] IS NULL) OR abs(ours[i] - theirs[i]) > 0.000001
    ) AS differing
    FROM warehouse FULL JOIN lake USING (grid_id, period_date)
)
SELECT grid_id, period_date,
       CASE WHEN theirs IS NULL THEN 'only_warehouse' WHEN ours IS NULL THEN 'only_lake'
            WHEN len(differing) > 0 THEN 'differs' ELSE 'equal' END AS status,
       if(status = 'differs', array_to_string(differing, ','), '') AS differing_metrics,
       ours[1]::BIGINT AS warehouse_periods, theirs[1]::BIGINT AS lake_periods,
       ours[3] AS warehouse_avg_actual, theirs[3] AS lake_avg_actual
FROM paired
