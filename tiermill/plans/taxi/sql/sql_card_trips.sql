SELECT tpep_pickup_datetime, trip_distance, total_amount
FROM taxi_trips
WHERE payment_type = 1 AND total_amount > 0
