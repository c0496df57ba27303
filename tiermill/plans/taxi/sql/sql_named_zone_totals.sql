SELECT pulocationid, borough, zone_name, count(*) AS trips,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM taxi_trips LEFT JOIN taxi_zones ON pulocationid = locationid
GROUP BY pulocationid, borough, zone_name
