SELECT DISTINCT trip_distance, total_amount, tpep_pickup_datetime, pulocationid, dolocationid
FROM taxi_trips
WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0
QUALIFY rank() OVER (ORDER BY trip_distance DESC) = 1
