WITH positions AS (
    SELECT num_acc, try_cast(replace(lat, ',', '.') AS DOUBLE) AS y,
           try_cast(replace(lon, ',', '.') AS DOUBLE) AS x
    FROM (SELECT DISTINCT * FROM accidents)
    WHERE lat SIMILAR TO ' *[+-]?\d+([.,]\d+)? *' AND lon SIMILAR TO ' *[+-]?\d+([.,]\d+)? *'
      AND abs(y) <= 90 AND abs(x) <= 180 AND (y <> 0 OR x <> 0)
)
SELECT floor(y * 4) / 4 AS south, floor(x * 4) / 4 AS west,
       count(DISTINCT num_acc) AS accident_count, count(DISTINCT id_usager) AS persons,
       count(DISTINCT id_usager) FILTER (grav = 2) AS killed
FROM (SELECT DISTINCT num_acc FROM accidents)
LEFT JOIN positions USING (num_acc)
LEFT JOIN accident_persons USING (num_acc)
GROUP BY south, west
