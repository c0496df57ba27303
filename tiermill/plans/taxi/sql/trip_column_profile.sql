WITH measured AS (
    UNPIVOT taxi_trips ON trip_distance, fare_amount, total_amount INTO NAME column_name VALUE x
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
       min(x) AS min_value, max(x) AS max_value
FROM (VALUES ('trip_distance'), ('fare_amount'), ('total_amount')) profiled(column_name)
LEFT JOIN measured USING (column_name)
GROUP BY column_name
