-- An error e of n stays if (n e - sum)^2 <= 9 (n sum of squares - sum^2), which is the rule in whole numbers.
-- uses: national_readings
WITH RECURSIVE steps AS (
    SELECT grid_id, 0 AS step, count(*) AS readings, list(actual::HUGEINT - forecast) AS errors
    FROM national_readings WHERE actual IS NOT NULL AND forecast IS NOT NULL GROUP BY grid_id
    UNION ALL
    SELECT grid_id, step + 1, readings,
           list_filter(errors, lambda e: (n * e - total) * (n * e - total) <= 9 * (n * squares - total * total)) AS kept
    FROM (
        SELECT *, len(errors) AS n, list_sum(errors) AS total, list_sum([e * e FOR e IN errors]) AS squares FROM steps
    )
    WHERE len(kept) < n
)
SELECT grid_id, step AS rounds, readings - len(errors) AS outlier_count, len(errors) AS kept_count,
       list_avg(errors) AS mean_error, list_stddev_pop(errors) AS stddev_error,
       list_min(errors)::BIGINT AS min_error, list_max(errors)::BIGINT AS max_error
FROM steps
QUALIFY step = max(step) OVER (PARTITION BY grid_id)
