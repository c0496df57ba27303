-- Each byte is written as two hexadecimal digits, and strings of 400 are compared by their MD5.
WITH texts AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS number, doc_id,
        hex(encode(coalesce(text, ''))) AS digits
    FROM documents
), blocks AS (
    SELECT number, base, substring(digits, 2 * base + 1, 2 * 799) AS digits
    FROM (SELECT *, unnest(range(0, strlen(digits) // 2, 400)) AS base FROM texts)
), bytes AS (
    SELECT number, base + step AS place, left(ahead, 2) AS byte,
        CASE WHEN strlen(ahead) = 2 * 400 THEN md5_number(ahead) END AS string
    FROM (
        SELECT *, substring(digits, 2 * step + 1, 2 * 400) AS ahead
        FROM (SELECT *, unnest(range(least(400, strlen(digits) // 2))) AS step FROM blocks)
    )
), repeated AS (
    SELECT string FROM bytes GROUP BY string HAVING count(string) > 1
), covered AS (
    SELECT number, place, byte,
        coalesce(place - max(place) FILTER (r.string IS NOT NULL) OVER so_far < 400, false) AS gone
    FROM bytes b LEFT JOIN repeated r ON r.string = b.string
    WINDOW so_far AS (PARTITION BY number ORDER BY place)
), marked AS (
    SELECT *, gone > lag(gone, 1, false) OVER (PARTITION BY number ORDER BY place) AS opens_span
    FROM covered
)
SELECT doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (opens_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
        AS kept_sha256
FROM texts LEFT JOIN marked USING (number)
GROUP BY number, doc_id
