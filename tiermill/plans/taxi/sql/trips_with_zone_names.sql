SELECT tpep_pickup_datetime, pulocationid, dolocationid, total_amount,
       pickup.borough AS pickup_borough, pickup.zone_name AS pickup_zone,
       dropoff.borough AS dropoff_borough, dropoff.zone_name AS dropoff_zone
FROM taxi_trips
LEFT JOIN taxi_zones pickup ON pulocationid = pickup.locationid
LEFT JOIN taxi_zones dropoff ON dolocationid = dropoff.locationid
