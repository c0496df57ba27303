SELECT tpep_pickup_datetime, pulocationid, passenger_count, trip_distance, fare_amount, file_month,
       passenger_count <= 0 AS no_passenger, trip_distance <= 0 AS no_distance,
       fare_amount <= 0 AS no_fare, no_passenger OR no_distance OR no_fare AS any_failed
FROM taxi_trips
WHERE (passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0) IS NOT TRUE
