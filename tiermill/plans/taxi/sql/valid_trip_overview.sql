SELECT (SELECT count(*) FROM taxi_trips) AS raw_trips, count(*) AS valid_trips,
       avg(trip_distance) AS mean_distance, max(trip_distance) AS max_distance,
       max(total_amount) AS max_total
FROM taxi_trips
WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0
