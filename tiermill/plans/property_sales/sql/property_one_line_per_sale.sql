SELECT id_mutation, count(*) OVER (PARTITION BY id_mutation) AS line_count,
       CASE WHEN surface_reelle_bati SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?'
            THEN surface_reelle_bati::DOUBLE END AS built_area,
       date_mutation, valeur_fonciere, type_local, id_parcelle
FROM property_lines
QUALIFY row_number() OVER (
    PARTITION BY id_mutation
    ORDER BY built_area DESC, date_mutation DESC, valeur_fonciere DESC, type_local DESC,
             id_parcelle DESC
) = 1
