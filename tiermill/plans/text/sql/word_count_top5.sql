WITH counts AS (
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents)
    GROUP BY word
)
SELECT row_number() OVER (ORDER BY occurrences DESC, word)::INT AS place, word, occurrences,
       count(*) OVER () AS vocabulary_size
FROM counts
QUALIFY place <= 5
