WITH scenes AS (SELECT DISTINCT * FROM accidents),
     places AS (SELECT DISTINCT * FROM accident_places),
     vehicles AS (SELECT DISTINCT * FROM accident_vehicles),
     persons AS (SELECT DISTINCT * FROM accident_persons),
problems(problem, num_acc) AS (
    SELECT 'place_without_accident', num_acc FROM places ANTI JOIN scenes USING (num_acc)
    UNION ALL
    SELECT 'vehicle_without_accident', num_acc FROM vehicles ANTI JOIN scenes USING (num_acc)
    UNION ALL
    SELECT 'person_without_accident', num_acc FROM persons ANTI JOIN scenes USING (num_acc)
    UNION ALL
    SELECT 'accident_without_place', num_acc FROM scenes ANTI JOIN places USING (num_acc)
    UNION ALL
    SELECT 'accident_without_vehicle', num_acc FROM scenes ANTI JOIN vehicles USING (num_acc)
    UNION ALL
    SELECT 'accident_without_person', num_acc FROM scenes ANTI JOIN persons USING (num_acc)
    UNION ALL
    SELECT 'person_without_vehicle', num_acc
    FROM persons ANTI JOIN vehicles USING (num_acc, id_vehicule)
)
SELECT problem, num_acc, count(*) AS row_count FROM problems GROUP BY problem, num_acc
