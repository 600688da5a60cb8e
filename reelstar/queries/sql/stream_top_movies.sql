SELECT (row_number() OVER (ORDER BY avg_rating DESC, total_ratings DESC, movie_id))::INT AS place, *
FROM (
    SELECT movie_id, title, count(*) AS total_ratings,
           (20000 * sum(rating) + count(*)) // (2 * count(*)) / 10000 AS avg_rating
    FROM valid_rows JOIN stored_movies USING (movie_id)
    GROUP BY ALL
)
WHERE total_ratings >= 20
QUALIFY place <= 10
