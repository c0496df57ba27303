WITH measured AS (
    SELECT *,
           round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 6) AS tenths,
           round(trip_distance::DECIMAL(24, 2) * 1.60934, 2) AS km
    FROM taxi_trips
), counts AS (
    SELECT count(*) AS total,
           count(*) FILTER (passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0)
               AS occupied_fare,
           count(*) FILTER (passenger_count > 0 AND trip_distance > 0 AND total_amount > 0)
               AS occupied_total,
           count(*) FILTER (total_amount > 0 AND trip_distance > 0) AS billed,
           count(*) FILTER (fare_amount > 0 AND trip_distance > 0
                            AND tpep_dropoff_datetime > tpep_pickup_datetime) AS timed,
           count(*) FILTER (payment_type = 1 AND total_amount > 0) AS card,
           count(*) FILTER (fare_amount > 0) AS streamed,
           count(*) FILTER (trip_distance < 2) AS short,
           count(*) FILTER (tenths > 0 AND tenths < 1800 AND km > 0 AND fare_amount >= 0)
               AS plausible,
           count(*) FILTER (fare_amount > 0 AND fare_amount < 200
                            AND trip_distance > 0 AND trip_distance < 100
                            AND tip_amount >= 0 AND tip_amount < 100
                            AND passenger_count > 0 AND payment_type IS NOT NULL) AS trainable
    FROM measured
)
SELECT rule_set, kept, total - kept AS discarded,
       100 * (total - kept) / nullif(total, 0) AS discarded_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total) INTO NAME rule_set VALUE kept)
