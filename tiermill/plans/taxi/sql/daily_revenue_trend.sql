WITH days AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_day, count(*) AS trips,
           sum(total_amount::DECIMAL(24, 2) * 100)::BIGINT AS cents
    FROM taxi_trips
    WHERE total_amount > 0 AND trip_distance > 0
      AND strftime(tpep_pickup_datetime, '%Y-%m') = file_month
    GROUP BY pickup_day
), paired AS (
    SELECT *, lag(cents) OVER (ORDER BY pickup_day) AS earlier FROM days
)
SELECT pickup_day, trips, cents / 100 AS revenue, earlier / 100 AS previous_revenue,
       (cents - earlier) / 100 AS revenue_change,
       round(1000 * (cents - earlier) / earlier) / 10 AS change_pct,
       round(sum(cents) OVER frame / count(*) OVER frame) / 100 AS mean_7
FROM paired
WINDOW frame AS (ORDER BY pickup_day ROWS 6 PRECEDING)
