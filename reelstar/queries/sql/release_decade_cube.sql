SELECT coalesce(era, 'all') AS release_decade, rating_year, count(*) AS total_ratings,
       (20000 * sum(rating_value) + count(*)) // (2 * count(*)) / 10000 AS avg_rating,
       count(DISTINCT customer_id) AS usuarios_activos, count(DISTINCT movie_id) AS peliculas_calificadas
FROM (
    SELECT *, year(full_date)::SMALLINT AS rating_year,
           CASE WHEN title IS NULL THEN 'unlisted'
                WHEN coalesce(year_of_release, 1800) = 1800 THEN 'unknown'
                ELSE (floor(year_of_release / 10)::INT * 10)::VARCHAR
           END AS era
    FROM dated_facts LEFT JOIN stored_movies USING (movie_id)
)
GROUP BY CUBE (era, rating_year)
HAVING count(*) > 0
