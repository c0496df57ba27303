WITH votes AS (
    SELECT DISTINCT * FROM movie_ratings WHERE rating BETWEEN 0.5 AND 5
)
SELECT try_cast(regexp_extract(title, '\((\d{4})\) *$', 1) AS INT) AS release_year,
       count(*) AS votes, count(DISTINCT movieid) AS movie_count, avg(rating) AS mean_rating
FROM votes JOIN movies USING (movieid)
GROUP BY release_year
