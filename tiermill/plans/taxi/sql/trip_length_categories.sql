WITH measured AS (
    SELECT *,
           round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 6) AS tenths,
           round(trip_distance::DECIMAL(24, 2) * 1.60934, 2) AS km
    FROM taxi_trips
), judged AS (
    SELECT *, tenths > 0 AND tenths < 1800 AND km > 0 AND fare_amount >= 0 AS clean FROM measured
)
SELECT CASE WHEN km < 2 THEN 'courte' WHEN km < 8 THEN 'moyenne' ELSE 'longue' END AS category,
       count(*) AS raw_trips,
       count(*) FILTER (clean) AS clean_trips,
       avg(round((fare_amount::DECIMAL(24, 2) * 10000)::DOUBLE / (km * 100)::DOUBLE))
           FILTER (clean) / 100 AS mean_price_per_km
FROM judged
GROUP BY category
