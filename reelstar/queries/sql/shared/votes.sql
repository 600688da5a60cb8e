-- Each customer's current rating of each movie.
SELECT customer_id, movie_id, rating
FROM valid_rows
QUALIFY row_number() OVER (PARTITION BY customer_id, movie_id ORDER BY full_date DESC, seq) = 1
