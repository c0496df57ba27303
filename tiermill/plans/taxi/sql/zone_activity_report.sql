SELECT pulocationid, borough, zone_name, count(*) AS trips,
       round(sum(trip_distance::DECIMAL(24, 2) * 100)::DOUBLE / count(trip_distance)) / 100
           AS mean_distance,
       round(sum(fare_amount::DECIMAL(24, 2) * 100)::DOUBLE / count(fare_amount)) / 100
           AS mean_fare,
       round(sum(tip_amount::DECIMAL(24, 2) * 100)::DOUBLE / count(tip_amount)) / 100 AS mean_tip,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM taxi_trips JOIN taxi_zones ON pulocationid = locationid
WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0
GROUP BY pulocationid, borough, zone_name
