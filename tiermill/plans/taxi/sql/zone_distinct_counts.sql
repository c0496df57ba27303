SELECT pulocationid, count(*) AS trips,
       count(DISTINCT dolocationid) AS destinations,
       count(DISTINCT tpep_pickup_datetime::DATE) AS active_days,
       count(DISTINCT total_amount) AS distinct_totals
FROM taxi_trips
GROUP BY pulocationid
