SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, tpep_pickup_datetime, pulocationid,
       trip_distance, total_amount, file_month
FROM taxi_trips
WHERE tpep_pickup_datetime >= '2024-01-01' AND tpep_pickup_datetime < '2024-02-01'
  AND trip_distance < 2
