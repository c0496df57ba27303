SELECT pulocationid, count(*) AS trips,
       round(sum(fare_amount::DECIMAL(24, 2) * 100)::DOUBLE / count(fare_amount)) / 100 AS mean_fare
FROM taxi_trips
GROUP BY pulocationid
