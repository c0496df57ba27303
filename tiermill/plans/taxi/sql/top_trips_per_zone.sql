SELECT pulocationid, row_number() OVER dearest::INT AS place,
       total_amount, trip_distance, tpep_pickup_datetime
FROM taxi_trips
WHERE total_amount > 0 AND trip_distance > 0
WINDOW dearest AS (
    PARTITION BY pulocationid
    ORDER BY total_amount DESC, trip_distance DESC, tpep_pickup_datetime NULLS LAST
)
QUALIFY place <= 3
