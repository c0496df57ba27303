WITH roads AS (
    SELECT num_acc, count(*) AS road_count, min(catr) FILTER (catr > 0) AS catr
    FROM (SELECT DISTINCT * FROM accident_places)
    GROUP BY num_acc
)
SELECT nullif(agglo, -1) AS agglo, catr, nullif(catv, -1) AS catv,
       count(*) FILTER (grav = 1) AS unharmed,
       count(*) FILTER (grav = 2) AS killed,
       count(*) FILTER (grav = 3) AS hospitalised,
       count(*) FILTER (grav = 4) AS slightly_injured,
       count(*) FILTER (grav IS NULL OR grav NOT BETWEEN 1 AND 4) AS unknown_severity,
       count(*) AS persons
FROM (SELECT DISTINCT * FROM accident_persons)
JOIN (SELECT DISTINCT * FROM accidents) USING (num_acc)
LEFT JOIN (SELECT DISTINCT * FROM accident_vehicles) USING (num_acc, id_vehicule)
LEFT JOIN roads USING (num_acc)
GROUP BY ALL
