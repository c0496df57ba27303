WITH votes AS (
    SELECT DISTINCT * FROM movie_ratings WHERE rating BETWEEN 0.5 AND 5
)
SELECT row_number() OVER (ORDER BY avg(rating) DESC, count(*) DESC, movieid)::INT AS place,
       movieid, title, count(*) AS votes, avg(rating) AS mean_rating
FROM votes JOIN movies USING (movieid)
GROUP BY movieid, title
HAVING count(*) >= 20
QUALIFY place <= 10
