WITH numbered AS (
    SELECT *, row_number() OVER in_time AS seq_no
    FROM taxi_trips
    WHERE total_amount > 0 AND trip_distance > 0 AND tpep_pickup_datetime IS NOT NULL
    WINDOW in_time AS (PARTITION BY pulocationid ORDER BY tpep_pickup_datetime, total_amount)
)
SELECT pulocationid, seq_no, tpep_pickup_datetime, total_amount,
       sum(total_amount::DECIMAL(18, 2)) OVER (PARTITION BY pulocationid ORDER BY seq_no)::DOUBLE
           AS running_revenue
FROM numbered
