WITH measured AS (
    SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60 AS duration
    FROM taxi_trips
)
SELECT (dayofweek(tpep_pickup_datetime) + 1)::INT AS weekday_no, count(*) AS trips,
       avg(duration) AS mean_minutes
FROM measured
WHERE duration > 0 AND duration < 180
GROUP BY weekday_no
