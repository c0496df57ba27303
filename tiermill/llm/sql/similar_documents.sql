-- Each term's contribution is a whole number of 2^-30, so that equal documents tie exactly.
WITH texts AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS number, doc_id,
        regexp_extract_all(lower(coalesce(text, '')), '[\pL\pN]+') AS words
    FROM documents
    WHERE doc_id IS NOT NULL
), postings AS (
    SELECT number, doc_id, length, term, count(*) AS occurrences
    FROM (SELECT number, doc_id, len(words) AS length, unnest(words) AS term FROM texts)
    GROUP BY ALL
), weights AS (
    SELECT term,
        ln(1 + ((SELECT count(*) FROM texts) - count(*) + 0.5e0) / (count(*) + 0.5e0)) AS weight
    FROM postings
    GROUP BY term
), gains AS (
    SELECT number, doc_id, term,
        round_even(weight * 2 ** 30 * (occurrences / (occurrences + saturation) * 2.2e0), 0) AS gain
    FROM (
        SELECT *,
            1.2e0 * (0.25e0 + 0.75e0 * length / (SELECT avg(len(words)) FROM texts)) AS saturation
        FROM postings JOIN weights USING (term)
    )
), scores AS (
    SELECT query_id, doc_id, sum(gain) / 2 ** 30 AS score
    FROM (SELECT DISTINCT doc_id AS query_id, term FROM postings WHERE doc_id % 100 = 0)
    JOIN gains USING (term)
    GROUP BY query_id, number, doc_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id, score
FROM scores
QUALIFY rank <= 10
