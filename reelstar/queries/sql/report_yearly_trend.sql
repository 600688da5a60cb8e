SELECT year(full_date)::SMALLINT AS year, count(*) AS total_ratings,
       (20000 * sum(rating_value) + count(*)) // (2 * count(*)) / 10000 AS avg_rating,
       count(DISTINCT customer_id) AS usuarios_activos, count(DISTINCT movie_id) AS peliculas_calificadas
FROM dated_facts
GROUP BY ALL
