WITH votes AS (
    SELECT DISTINCT * FROM movie_ratings WHERE rating BETWEEN 0.5 AND 5
)
SELECT userid, count(*) AS votes, count(DISTINCT movieid) AS movie_count,
       avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM votes
GROUP BY userid
