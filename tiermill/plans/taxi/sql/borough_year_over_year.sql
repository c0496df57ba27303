WITH months AS (
    SELECT borough, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           count(*) AS trips, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue,
           sum(cbd_congestion_fee::DECIMAL(18, 2))::DOUBLE AS congestion_fees
    FROM taxi_trips LEFT JOIN taxi_zones ON pulocationid = locationid
    WHERE total_amount > 0 AND trip_distance > 0
      AND strftime(tpep_pickup_datetime, '%Y-%m') = file_month
    GROUP BY borough, pickup_month
)
SELECT months.*, earlier.trips AS trips_year_before,
       100 * (months.trips - earlier.trips) / earlier.trips AS change_pct
FROM months
LEFT JOIN months earlier
    ON earlier.borough IS NOT DISTINCT FROM months.borough
   AND earlier.pickup_month = months.pickup_month - INTERVAL 1 YEAR
