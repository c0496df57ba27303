SELECT hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS trips,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue,
       100 * revenue / sum(revenue) OVER () AS share_pct
FROM taxi_trips
WHERE total_amount > 0 AND trip_distance > 0 AND tpep_pickup_datetime IS NOT NULL
GROUP BY pickup_hour
