WITH years AS (
    SELECT an, count(DISTINCT num_acc) AS accident_count, count(DISTINCT id_usager) AS persons,
           count(DISTINCT id_usager) FILTER (grav = 2) AS killed
    FROM (SELECT DISTINCT * FROM accidents) LEFT JOIN accident_persons USING (num_acc)
    WHERE an IS NOT NULL
    GROUP BY an
)
SELECT years.*, earlier.accident_count AS previous_count,
       100 * (years.accident_count - previous_count) / previous_count AS change_pct
FROM years LEFT JOIN years earlier ON earlier.an = years.an::BIGINT - 1
