WITH ranked AS (
    SELECT pulocationid, total_amount, total_amount::DECIMAL(24, 2) * 100 AS cents,
           row_number() OVER (PARTITION BY pulocationid ORDER BY total_amount DESC)::INT AS place,
           sum(cents) OVER (PARTITION BY pulocationid)::DOUBLE AS zone_cents
    FROM taxi_trips
    WHERE total_amount > 0 AND trip_distance > 0
      AND strftime(tpep_pickup_datetime, '%Y-%m') = file_month
)
SELECT pulocationid, place, borough, zone_name, total_amount, zone_cents / 100 AS zone_revenue,
       round((cents * 100000)::DOUBLE / zone_cents) / 1000 AS share_pct
FROM ranked LEFT JOIN taxi_zones ON pulocationid = locationid
WHERE place <= 3
