WITH days AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_day,
           sum(total_amount::DECIMAL(24, 2) * 100)::BIGINT AS cents
    FROM taxi_trips
    WHERE total_amount > 0 AND trip_distance > 0
    GROUP BY pickup_day
)
SELECT pickup_day, cents / 100 AS revenue,
       round(sum(cents) OVER frame / count(*) OVER frame) / 100 AS mean_7
FROM days
WINDOW frame AS (ORDER BY pickup_day NULLS FIRST ROWS 6 PRECEDING)
