SELECT coalesce(pulocationid, locationid) AS zone_id,
       CASE WHEN locationid IS NULL THEN 'trips_only'
            WHEN file_month IS NULL THEN 'lookup_only'
            ELSE 'both' END AS presence,
       borough, zone_name, count(file_month) AS trips
FROM taxi_trips FULL JOIN taxi_zones ON pulocationid = locationid
GROUP BY ALL
