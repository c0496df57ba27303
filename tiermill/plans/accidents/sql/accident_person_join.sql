WITH roads AS (
    SELECT num_acc, count(*) AS road_count, min(catr) FILTER (catr > 0) AS catr
    FROM (SELECT DISTINCT * FROM accident_places)
    GROUP BY num_acc
)
SELECT id_usager, num_acc, id_vehicule, catu, grav, an, dep, atm, catv,
       coalesce(road_count, 0) AS road_count, catr
FROM (SELECT DISTINCT * FROM accident_persons)
LEFT JOIN (SELECT DISTINCT * FROM accidents) USING (num_acc)
LEFT JOIN (SELECT DISTINCT * FROM accident_vehicles) USING (num_acc, id_vehicule)
LEFT JOIN roads USING (num_acc)
