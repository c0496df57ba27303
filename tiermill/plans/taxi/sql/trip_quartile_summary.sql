WITH measured AS (
    UNPIVOT taxi_trips ON trip_distance, fare_amount, total_amount INTO NAME column_name VALUE x
), sorted AS (
    SELECT column_name, count(x) AS n, list(x ORDER BY x) AS ascending
    FROM (VALUES ('trip_distance'), ('fare_amount'), ('total_amount')) profiled(column_name)
    LEFT JOIN measured USING (column_name)
    GROUP BY column_name
)
SELECT column_name, n AS value_count, ascending[1] AS min_value, ascending[(n + 3) // 4] AS q25,
       ascending[(n + 1) // 2] AS q50, ascending[(3 * n + 3) // 4] AS q75, ascending[n] AS max_value
FROM sorted
