SELECT row_number() OVER dearest AS sort_position, total_amount, tpep_pickup_datetime, pulocationid
FROM taxi_trips
WINDOW dearest AS (
    ORDER BY total_amount DESC NULLS LAST, tpep_pickup_datetime NULLS LAST, pulocationid NULLS LAST
)
