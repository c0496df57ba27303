SELECT *
FROM (SELECT * FROM accident_updates UNION ALL BY NAME SELECT * FROM accidents)
QUALIFY row_number() OVER (PARTITION BY num_acc ORDER BY delivery DESC NULLS LAST) = 1
