WITH votes AS (
    SELECT DISTINCT * FROM movie_ratings WHERE rating BETWEEN 0.5 AND 5
), genres AS (
    SELECT DISTINCT movieid, title, genre
    FROM movies, unnest(string_split(genres, '|')) pieces(genre)
    WHERE genre <> ''
)
SELECT genre, row_number() OVER best::INT AS place, movieid, title, count(*) AS votes,
       avg(rating) AS mean_rating
FROM votes JOIN genres USING (movieid)
GROUP BY genre, movieid, title
HAVING count(*) >= 20
WINDOW best AS (PARTITION BY genre ORDER BY avg(rating) DESC, count(*) DESC, movieid)
QUALIFY place <= 10
