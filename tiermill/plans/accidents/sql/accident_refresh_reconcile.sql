WITH refreshed AS (
    SELECT * EXCLUDE delivery
    FROM (SELECT * FROM accident_updates UNION ALL BY NAME SELECT * FROM accidents)
    QUALIFY row_number() OVER (PARTITION BY num_acc ORDER BY delivery DESC NULLS LAST) = 1
), versions AS (
    SELECT *, true AS is_old FROM accidents UNION ALL SELECT *, false FROM refreshed
)
SELECT * EXCLUDE is_old, count(*) FILTER (is_old) AS old_copies,
       count(*) FILTER (NOT is_old) AS new_copies
FROM versions
GROUP BY ALL
HAVING old_copies <> new_copies
