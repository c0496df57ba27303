SELECT * REPLACE (coalesce(passenger_count, 0) AS passenger_count,
                  coalesce(tip_amount, 0) AS tip_amount,
                  coalesce(cbd_congestion_fee, 0) AS cbd_congestion_fee)
FROM (SELECT DISTINCT * EXCLUDE file_month FROM taxi_trips)
