SELECT pickup.borough AS pickup_borough, dropoff.borough AS dropoff_borough, count(*) AS trips,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue,
       100 * trips / sum(trips) OVER (PARTITION BY pickup_borough) AS share_pct
FROM taxi_trips
LEFT JOIN taxi_zones pickup ON pulocationid = pickup.locationid
LEFT JOIN taxi_zones dropoff ON dolocationid = dropoff.locationid
WHERE total_amount > 0 AND trip_distance > 0
GROUP BY pickup_borough, dropoff_borough
