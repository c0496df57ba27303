WITH votes AS (
    SELECT DISTINCT * FROM movie_ratings WHERE rating BETWEEN 0.5 AND 5
), genres AS (
    SELECT DISTINCT movieid, title, genre
    FROM movies, unnest(string_split(genres, '|')) pieces(genre)
    WHERE genre <> ''
)
SELECT genre, count(*) AS votes, count(DISTINCT movieid) AS movie_count,
       count(DISTINCT userid) AS user_count, avg(rating) AS mean_rating
FROM votes JOIN genres USING (movieid)
GROUP BY genre
