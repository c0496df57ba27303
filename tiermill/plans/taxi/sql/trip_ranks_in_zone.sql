SELECT pulocationid, total_amount, row_number() OVER dearest AS row_no,
       rank() OVER dearest AS rank_no, dense_rank() OVER dearest AS dense_rank_no
FROM taxi_trips
WHERE total_amount > 0 AND trip_distance > 0
  AND strftime(tpep_pickup_datetime, '%Y-%m') = file_month
WINDOW dearest AS (PARTITION BY pulocationid ORDER BY total_amount DESC)
