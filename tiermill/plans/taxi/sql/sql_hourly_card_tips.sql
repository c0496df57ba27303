SELECT hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS trips,
       round(sum(tip_amount::DECIMAL(24, 2) * 100)::DOUBLE / count(tip_amount)) / 100 AS mean_tip
FROM taxi_trips
WHERE payment_type = 1
GROUP BY pickup_hour
