WITH people AS (
    SELECT *, an::BIGINT - an_nais AS age
    FROM (SELECT DISTINCT * FROM accident_persons)
    LEFT JOIN (SELECT DISTINCT * FROM accidents) USING (num_acc)
), counts AS (
    SELECT nullif(catu, -1) AS catu,
           CASE WHEN age BETWEEN 0 AND 17 THEN '0-17'
                WHEN age BETWEEN 18 AND 24 THEN '18-24'
                WHEN age BETWEEN 25 AND 44 THEN '25-44'
                WHEN age BETWEEN 45 AND 64 THEN '45-64'
                WHEN age BETWEEN 65 AND 110 THEN '65-110'
                ELSE 'unknown' END AS age_band,
           nullif(grav, -1) AS grav, count(*) AS persons
    FROM people
    GROUP BY ALL
)
SELECT *, 100 * persons / sum(persons) OVER (PARTITION BY catu, age_band) AS share_pct FROM counts
