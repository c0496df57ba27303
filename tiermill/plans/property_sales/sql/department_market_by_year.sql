WITH typed AS (
    SELECT id_mutation, code_departement, try_cast(date_mutation AS DATE) AS sold,
           try_cast(valeur_fonciere AS DECIMAL(18, 2)) AS price
    FROM property_lines
    WHERE date_mutation SIMILAR TO '\d{4}-\d\d-\d\d' AND date_mutation >= '0001'
      AND valeur_fonciere SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?' AND code_departement <> ''
), sales AS (
    SELECT *, count(*) OVER (PARTITION BY id_mutation) AS lines
    FROM typed
    WHERE sold IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (
        PARTITION BY id_mutation ORDER BY price DESC, sold DESC, code_departement DESC
    ) = 1
)
SELECT code_departement, year(sold)::INT AS sale_year, count(*) AS sale_count,
       sum(lines)::BIGINT AS line_count, sum(price)::DOUBLE AS turnover
FROM sales
GROUP BY code_departement, sale_year
