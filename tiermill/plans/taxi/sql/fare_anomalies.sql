WITH priced AS (
    SELECT pulocationid, tpep_pickup_datetime, trip_distance, fare_amount,
           round((fare_amount::DECIMAL(24, 2) * 1000000000)::DOUBLE
                 / (trip_distance::DECIMAL(24, 2) * 16093400)::DOUBLE) AS cents
    FROM taxi_trips
    WHERE pulocationid IS NOT NULL AND fare_amount > 0 AND trip_distance > 0
), quartiles AS (
    SELECT pulocationid,
           list(cents ORDER BY cents)[(count(*) + 3) // 4] AS low,
           list(cents ORDER BY cents)[(3 * count(*) + 3) // 4] AS high
    FROM priced
    GROUP BY pulocationid
)
SELECT pulocationid, tpep_pickup_datetime, trip_distance, fare_amount, cents / 100 AS fare_per_km,
       low / 100 AS q25, high / 100 AS q75,
       CASE WHEN cents < low THEN 'low' ELSE 'high' END AS direction
FROM priced JOIN quartiles USING (pulocationid)
WHERE cents < low - 1.5 * (high - low) OR cents > high + 1.5 * (high - low)
