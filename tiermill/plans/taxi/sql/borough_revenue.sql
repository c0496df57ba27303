SELECT borough, count(*) AS trips, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM taxi_trips JOIN taxi_zones ON pulocationid = locationid
WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0
GROUP BY borough
