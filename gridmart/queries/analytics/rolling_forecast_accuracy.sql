-- uses: national_readings
WITH kept AS (
    SELECT grid_id, period_date AS day, actual - forecast AS error
    FROM national_readings WHERE forecast BETWEEN 0 AND 1000 AND actual BETWEEN 0 AND 1000
)
SELECT grid_id, period_date, count(DISTINCT day)::INT AS days_count, count(*) AS periods_count,
       avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       count(*) FILTER (abs(error) <= 10) AS accurate_periods
FROM (SELECT *, day + unnest(range(7))::INT AS period_date FROM kept)
GROUP BY grid_id, period_date
HAVING max(day) = period_date
