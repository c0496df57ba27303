WITH days AS (
    SELECT pulocationid, tpep_pickup_datetime::DATE AS pickup_day,
           sum(total_amount::DECIMAL(24, 2) * 100)::BIGINT AS cents
    FROM taxi_trips
    WHERE total_amount > 0 AND trip_distance > 0 AND tpep_pickup_datetime IS NOT NULL
    GROUP BY pulocationid, pickup_day
)
SELECT pulocationid, pickup_day, cents / 100 AS revenue, count(*) OVER frame::INT AS days_in_frame,
       round(sum(cents) OVER frame / count(*) OVER frame) / 100 AS mean_7_days
FROM days
WINDOW frame AS (PARTITION BY pulocationid ORDER BY pickup_day RANGE INTERVAL 6 DAYS PRECEDING)
