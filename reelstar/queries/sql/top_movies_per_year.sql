WITH ranked AS (
    SELECT year(full_date)::SMALLINT AS year,
           (row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, movie_id))::INT AS place,
           movie_id, title, count(*) AS total_ratings,
           (20000 * sum(rating_value) + count(*)) // (2 * count(*)) / 10000 AS avg_rating
    FROM dated_facts JOIN stored_movies USING (movie_id)
    GROUP BY year, movie_id, title
)
SELECT ranked.*, earlier.place::BIGINT AS previous_place
FROM ranked LEFT JOIN ranked earlier ON earlier.movie_id = ranked.movie_id AND earlier.year = ranked.year - 1
WHERE ranked.place <= 10
