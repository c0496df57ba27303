SELECT passenger_count, count(*) AS trips
FROM taxi_trips
WHERE passenger_count IS NOT NULL
GROUP BY passenger_count
