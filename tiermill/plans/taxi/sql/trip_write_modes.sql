WITH parts AS (
    SELECT *, CASE WHEN file_month = min(file_month) OVER () THEN 'oldest' ELSE 'others' END AS part
    FROM taxi_trips
), steps(step_no, write_mode, refused, stored) AS (
    VALUES (1, 'error', false, ['oldest']),
           (2, 'append', false, ['oldest', 'others']),
           (3, 'ignore', false, ['oldest', 'others']),
           (4, 'error', true, ['oldest', 'others']),
           (5, 'overwrite', false, ['others'])
)
SELECT step_no, write_mode, refused, count(part) AS row_count,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM steps LEFT JOIN parts ON list_contains(stored, part)
GROUP BY step_no, write_mode, refused
