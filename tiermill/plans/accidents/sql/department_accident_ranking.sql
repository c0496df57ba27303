WITH counts AS (
    SELECT CASE length(trim(dep, ' ')) WHEN 0 THEN NULL WHEN 1 THEN '0' ELSE '' END
               || upper(trim(dep, ' ')) AS department,
           count(DISTINCT num_acc) AS accident_count
    FROM accidents
    GROUP BY department
)
SELECT *, rank() OVER (ORDER BY accident_count DESC)::INT AS rank_no,
       100 * accident_count / sum(accident_count) OVER () AS share_pct
FROM counts
WHERE department IS NOT NULL
