-- uses: warehouse_build, freshness_gate
SELECT grid_id, fresh_rows,
       CASE WHEN fresh_rows = 0 THEN 'stale' WHEN bool_or(status = 'held') THEN 'failed' ELSE 'ok' END AS status,
       max(if(is_fresh AND mart = 'mart_daily_intensity', row_count, 0)) AS intensity_rows,
       max(if(is_fresh AND mart = 'mart_forecast_accuracy', row_count, 0)) AS accuracy_rows,
       max(if(is_fresh AND mart = 'mart_daily_generation_mix', row_count, 0)) AS mix_rows
FROM warehouse_build JOIN freshness_gate USING (grid_id)
WHERE raw_table = 'raw_national_intensity'
GROUP BY grid_id, fresh_rows
