SELECT (row_number() OVER (ORDER BY score DESC, total_ratings DESC, movie_id))::INT AS place, *
FROM (
    SELECT movie_id, title, count(*) AS total_ratings,
           (sum(rating_value) + 25 * (SELECT avg(rating_value) FROM stored_ratings)) / (count(*) + 25) AS score
    FROM stored_ratings JOIN stored_movies USING (movie_id)
    GROUP BY movie_id, title
)
QUALIFY place <= 100
