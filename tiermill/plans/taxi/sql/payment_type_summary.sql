SELECT payment_type, count(*) AS trips, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue,
       round(sum(tip_amount::DECIMAL(24, 2) * 100)::DOUBLE / count(tip_amount)) / 100 AS mean_tip,
       100 * count(*) FILTER (tip_amount > 0) / trips AS tipped_pct,
       100 * trips / sum(trips) OVER () AS share_pct
FROM taxi_trips
WHERE total_amount > 0 AND trip_distance > 0
GROUP BY payment_type
