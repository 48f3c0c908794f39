SELECT md5(day::VARCHAR) AS date_key, day::DATE AS full_date, dayofweek(day)::INT AS day_of_week,
       rpad(dayname(day), 9, ' ') AS day_name, day(day)::INT AS day_of_month, month(day)::INT AS month_number,
       rpad(monthname(day), 9, ' ') AS month_name, quarter(day)::INT AS quarter, year(day)::INT AS year,
       isodow(day) >= 6 AS is_weekend
FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS days(day)
