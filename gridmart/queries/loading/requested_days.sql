-- Every day of every backfill request, with the request's first day.
SELECT request_id, grid_id, coalesce(from_date, DATE '2025-10-01') AS first_day,
       unnest(generate_series(first_day, coalesce(to_date, DATE '2026-03-31'), INTERVAL 1 DAY))::DATE AS day
FROM backfill_requests
