SELECT movieid, title, count(rating) AS votes, count(DISTINCT userid) AS user_count,
       avg(rating) AS mean_rating
FROM movies
LEFT JOIN (SELECT DISTINCT * FROM movie_ratings WHERE rating BETWEEN 0.5 AND 5) USING (movieid)
GROUP BY movieid, title
