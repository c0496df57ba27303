SELECT n, n * n AS square
FROM (SELECT row_number() OVER () AS n FROM taxi_trips)
WHERE n % 2 = 0
