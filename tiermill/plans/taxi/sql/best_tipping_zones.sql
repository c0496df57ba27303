WITH measured AS (
    SELECT *,
           round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 6) AS tenths,
           round(trip_distance::DECIMAL(24, 2) * 1.60934, 2) AS km
    FROM taxi_trips
), figures AS (
    SELECT pulocationid, count(*) AS trips, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue,
           round(sum(tip_amount::DECIMAL(24, 2) * 100)::DOUBLE / count(tip_amount)) / 100
               AS mean_tip,
           round(sum(tenths) / count(*)) / 10 AS mean_minutes
    FROM measured
    WHERE tenths > 0 AND tenths < 1800 AND km > 0 AND fare_amount >= 0
    GROUP BY pulocationid
)
SELECT row_number() OVER (ORDER BY mean_tip DESC NULLS LAST, pulocationid NULLS LAST)::INT AS place,
       pulocationid, borough, zone_name, trips, revenue, mean_tip, mean_minutes
FROM figures LEFT JOIN taxi_zones ON pulocationid = locationid
WHERE trips >= 1000
QUALIFY place <= 10
