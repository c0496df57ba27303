SELECT pulocationid, row_number() OVER in_time AS seq_no, tpep_pickup_datetime,
       lead(tpep_pickup_datetime) OVER in_time AS next_pickup,
       date_diff('second', tpep_pickup_datetime, next_pickup) AS gap_seconds
FROM taxi_trips
WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
WINDOW in_time AS (PARTITION BY pulocationid ORDER BY tpep_pickup_datetime)
