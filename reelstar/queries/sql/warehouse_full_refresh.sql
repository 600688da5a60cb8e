SELECT days.numbers[3]::SMALLINT AS year, count(*) AS total_ratings,
       (20000 * sum(rating_value) + count(*)) // (2 * count(*)) / 10000 AS avg_rating,
       count(DISTINCT customer_id) AS usuarios_activos, count(DISTINCT movie_id) AS peliculas_calificadas
FROM loaded_facts
LEFT JOIN (SELECT * FROM export_lines WHERE table_name = 'dim_fecha' AND reason IS NULL) days
  ON days.numbers[1] = date_key
GROUP BY ALL
