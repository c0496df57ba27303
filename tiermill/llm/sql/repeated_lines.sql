-- The job orders different texts under one id by a hash that DuckDB lacks, so this statement agrees
-- with it only where such texts share no window.
WITH texts AS (
    SELECT row_number() OVER (ORDER BY doc_id NULLS FIRST, text) AS document, doc_id, text
    FROM (SELECT DISTINCT doc_id, text FROM documents)
), lines AS (
    SELECT document, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT document, string_split(text, chr(10)) AS parts FROM texts)
), filled AS (
    SELECT document, number, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM lines
    WHERE content <> ''
), windows AS (
    SELECT document, number AS first_line, max(number) OVER three AS last_line,
        list(content) OVER three AS contents
    FROM filled
    WINDOW three AS (PARTITION BY document ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT *
    FROM windows
    WHERE len(contents) = 3
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY document, first_line) > 1
), removed AS (
    SELECT DISTINCT document, unnest(range(first_line, last_line + 1)) AS number, true AS gone
    FROM later
), marked AS (
    SELECT *, gone AND lag(gone) OVER (PARTITION BY document ORDER BY number) IS NULL AS opens_span
    FROM lines LEFT JOIN removed USING (document, number)
), shortened AS (
    SELECT document,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
        count(*) AS n_lines,
        count(gone) AS n_removed_lines,
        count(*) FILTER (opens_span) AS n_spans
    FROM marked
    GROUP BY document
)
SELECT d.doc_id, s.text,
    coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed_lines, 0) AS n_removed_lines,
    coalesce(n_spans, 0) AS n_spans
FROM documents d
JOIN texts t ON d.doc_id IS NOT DISTINCT FROM t.doc_id AND d.text IS NOT DISTINCT FROM t.text
LEFT JOIN shortened s ON s.document = t.document
