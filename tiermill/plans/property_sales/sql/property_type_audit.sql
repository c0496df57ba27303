WITH declared(column_name, kind) AS (
    SELECT 'date_mutation', 'date'
    UNION ALL
    SELECT unnest(['nombre_lots', 'nombre_pieces_principales']), 'int'
    UNION ALL
    SELECT unnest(['valeur_fonciere', 'lot1_surface_carrez', 'lot2_surface_carrez',
                   'lot3_surface_carrez', 'lot4_surface_carrez', 'lot5_surface_carrez',
                   'surface_reelle_bati', 'surface_terrain', 'longitude', 'latitude']), 'double'
), fields AS (
    SELECT * FROM (UNPIVOT property_lines ON COLUMNS(*) INTO NAME column_name VALUE field)
    WHERE field <> ''
), judged AS (
    SELECT column_name, field,
           CASE kind
               WHEN 'date' THEN field SIMILAR TO '\d{4}-\d\d-\d\d' AND field >= '0001'
                                AND try_cast(field AS DATE) IS NOT NULL
               WHEN 'int' THEN field SIMILAR TO '[+-]?[0-9]+' AND try_cast(field AS INT) IS NOT NULL
               ELSE field SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?'
           END AS fits
    FROM declared LEFT JOIN fields USING (column_name)
)
SELECT column_name, (SELECT count(*) FROM property_lines) - count(field) AS missing,
       count(field) FILTER (fits) AS readable, count(field) FILTER (NOT fits) AS unreadable,
       min(field) FILTER (NOT fits) AS first_unreadable
FROM judged
GROUP BY column_name
