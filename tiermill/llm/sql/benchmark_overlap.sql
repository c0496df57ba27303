WITH texts AS (
    SELECT row_number() OVER (ORDER BY text) AS number, text,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT text FROM documents UNION SELECT text FROM benchmark)
), ahead AS (
    SELECT number, place, list(word) OVER ten AS words
    FROM (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ten AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), windows AS (
    SELECT b.item_id, a.words
    FROM benchmark b JOIN texts t ON t.text = b.text JOIN ahead a ON a.number = t.number
    WHERE a.place = 1 OR len(a.words) = 10
), candidates AS (
    SELECT number, place, words[:size] AS words
    FROM ahead JOIN (SELECT DISTINCT words[1] AS opening, len(words) AS size FROM windows)
        ON opening = words[1]
), hits AS (
    SELECT number, count(DISTINCT hit) AS n_hit, list_distinct(list(item_id::VARCHAR)) AS items
    FROM (
        SELECT number, item_id, unnest(range(place, place + len(words))) AS hit
        FROM candidates JOIN windows USING (words)
    )
    GROUP BY number
)
SELECT d.doc_id,
    coalesce(len(t.words), 0) AS n_words,
    coalesce(h.n_hit, 0) AS n_hit,
    coalesce(len(h.items), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(h.items), ','), '')) AS items_sha256,
    h.number IS NOT NULL AS contaminated
FROM documents d
LEFT JOIN texts t ON t.text = d.text
LEFT JOIN hits h ON h.number = t.number
