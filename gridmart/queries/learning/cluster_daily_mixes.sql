-- All twenty iterations are run: those after the assignments have settled change nothing.
-- uses: daily_fuel_category_share
WITH RECURSIVE points AS (
    SELECT *, [renewable_pct, fossil_pct, other_pct] AS point FROM daily_fuel_category_share
),
steps AS (
    SELECT 0 AS step, [[80, 10, 10], [10, 80, 10], [10, 10, 80], [40, 40, 20]]::DOUBLE[][] AS centres
    UNION ALL
    SELECT step + 1, list_transform(centres, lambda centre, i: coalesce(means[list_position(numbers, i)], centre))
    FROM (
        SELECT step, centres, list(number) AS numbers, list(mean) AS means
        FROM (
            SELECT step, centres, list_position(distances, list_min(distances)) AS number,
                   [avg(renewable_pct), avg(fossil_pct), avg(other_pct)] AS mean
            FROM (SELECT *, [list_distance(centre, point) FOR centre IN centres] AS distances FROM steps, points)
            WHERE step < 20
            GROUP BY ALL
        )
        GROUP BY ALL
    )
),
placed AS (
    SELECT *, [list_distance(centre, point) FOR centre IN used] AS distances
    FROM (
        SELECT *, (SELECT centres FROM steps WHERE step = 19) AS used,
               (SELECT centres FROM steps WHERE step = 20) AS moved
        FROM points
    )
)
SELECT grid_id, region_id, period_date, list_position(distances, list_min(distances)) AS cluster_no,
       moved[cluster_no][1] AS centre_renewable, moved[cluster_no][2] AS centre_fossil,
       moved[cluster_no][3] AS centre_other
FROM placed
