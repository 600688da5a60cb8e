SELECT movie_id, title IS NOT NULL AS listed, title, year_of_release, count(rating_value) AS total_ratings,
       count(DISTINCT customer_id) AS customers,
       (20000 * sum(rating_value) + count(*)) // (2 * count(*)) / 10000 AS avg_rating
FROM stored_movies FULL JOIN stored_ratings USING (movie_id)
GROUP BY ALL
