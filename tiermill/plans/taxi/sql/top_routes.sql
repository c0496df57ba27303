WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trips,
           sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
    FROM taxi_trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY pulocationid, dolocationid
)
SELECT row_number() OVER (ORDER BY trips DESC, pulocationid, dolocationid)::INT AS place,
       pulocationid, dolocationid, pickup.zone_name AS pickup_zone,
       dropoff.zone_name AS dropoff_zone, trips, revenue
FROM routes
LEFT JOIN taxi_zones pickup ON pulocationid = pickup.locationid
LEFT JOIN taxi_zones dropoff ON dolocationid = dropoff.locationid
QUALIFY place <= 10
