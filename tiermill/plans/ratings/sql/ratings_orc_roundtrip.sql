SELECT userid, movieid, rating, rated_at, title FROM movie_ratings LEFT JOIN movies USING (movieid)
