WITH counts(key_name, number, key_value, row_count) AS (
    SELECT 'pulocationid', pulocationid, pulocationid::VARCHAR, count(*)
    FROM taxi_trips GROUP BY pulocationid
    UNION ALL
    SELECT 'movieid', movieid, movieid::VARCHAR, count(*) FROM movie_ratings GROUP BY movieid
    UNION ALL
    SELECT 'dep', NULL, dep, count(*) FROM accidents GROUP BY dep
)
SELECT key_name, row_number() OVER heaviest::INT AS place, key_value, row_count,
       100 * row_count / sum(row_count) OVER whole AS share_pct,
       row_count / avg(row_count) OVER whole AS ratio_to_mean
FROM counts
WINDOW whole AS (PARTITION BY key_name),
       heaviest AS (
           PARTITION BY key_name ORDER BY row_count DESC, number NULLS LAST, key_value NULLS LAST
       )
QUALIFY place <= 10
