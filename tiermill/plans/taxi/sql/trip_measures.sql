SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       pulocationid AS pickup_location, dolocationid AS dropoff_location,
       fare_amount, tip_amount, total_amount,
       date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60 AS duration_minutes,
       fare_amount / (trip_distance * 1.60934) AS price_per_km,
       tip_amount / nullif(total_amount, 0) * 100 AS tip_percentage
FROM taxi_trips
WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0
