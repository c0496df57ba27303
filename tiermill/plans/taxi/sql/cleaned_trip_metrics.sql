WITH measured AS (
    SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60 AS duration,
           round((fare_amount::DECIMAL(24, 2) * 1000000000)::DOUBLE
                 / (trip_distance::DECIMAL(24, 2) * 16093400)::DOUBLE) AS cents_per_km
    FROM taxi_trips
    WHERE trip_distance > 0
)
SELECT 'timed' AS rule_set, count(*) AS trips, avg(duration) AS mean_minutes,
       max(duration) AS max_minutes,
       avg(fare_amount / (trip_distance * 1.60934)) AS mean_price_per_km
FROM measured
WHERE fare_amount > 0 AND duration > 0
UNION ALL
SELECT 'billed', count(*), avg(duration), max(duration), avg(cents_per_km) / 100
FROM measured
WHERE total_amount > 0
