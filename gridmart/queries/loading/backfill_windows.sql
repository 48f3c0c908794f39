-- uses: requested_days
SELECT request_id, ((day - first_day) // 14 + 1)::INT AS window_no, grid_id,
       min(day) AS window_start, max(day) AS window_end, count(*)::INT AS day_count
FROM requested_days
GROUP BY ALL
