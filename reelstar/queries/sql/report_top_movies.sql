SELECT (row_number() OVER (ORDER BY avg_rating DESC, total_ratings DESC, movie_id))::INT AS place,
       title, year_of_release, total_ratings, avg_rating
FROM (
    SELECT movie_id, title, year_of_release, count(*) AS total_ratings,
           (20000 * sum(rating_value) + count(*)) // (2 * count(*)) / 10000 AS avg_rating
    FROM stored_ratings JOIN stored_movies USING (movie_id)
    GROUP BY ALL
)
QUALIFY place <= 10
