WITH counts AS (
    SELECT nullif(atm, -1) AS atm, nullif(grav, -1) AS grav, count(DISTINCT id_usager) AS persons
    FROM accident_persons JOIN (SELECT DISTINCT * FROM accidents) USING (num_acc)
    GROUP BY ALL
)
SELECT *, 100 * persons / sum(persons) OVER (PARTITION BY atm) AS share_pct FROM counts
